"""Expressions for click predictions and evaluation metrics, computed from scores or confusion matrix counts."""

from clickloom.functions.sql import clip, double, ratio_or_zero

DECISION_THRESHOLD = 0.5
PROBABILITY_DECIMALS = 6
_EPSILON = 2.0**-52

# Metrics for the positive (click) class, from columns tp, fp, fn and tn. A zero denominator gives 0.
CONFUSION_METRICS = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}


def predicts_click(score: str = "score", threshold: float = DECISION_THRESHOLD) -> str:
    """Check whether a score is at or above the decision threshold."""
    return f"({score} >= {double(threshold)})"


def log_loss(label: str = "label", score: str = "score") -> str:
    """Compute the cross-entropy of one prediction. Scores are clipped away from 0 and 1 to keep it finite."""
    probability = clip(score, _EPSILON, 1 - _EPSILON)
    return f"(-ln(IF({label} = 1, {probability}, 1 - {probability})))"


def served_probability(score: str = "score") -> str:
    """Round a score to six decimals for serving, using half-even rounding."""
    return f"bround({score}, {PROBABILITY_DECIMALS})"
