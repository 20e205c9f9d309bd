"""Rule-based click propensity: a baseline that needs no training and a ground truth for testing models."""

from clickloom.functions.features import PEAK_HOURS, WEEKEND_DAYS
from clickloom.functions.sql import clip, double, is_in

# Formula terms: a base rate, a bonus per condition met, the weight of the user's historical CTR,
# a session bonus that grows by 1/6000 per second up to a cap, and the output range.
BASE_PROPENSITY = 0.05
BONUSES = {
    is_in("hour_of_day", PEAK_HOURS): 0.06,
    is_in("day_of_week", WEEKEND_DAYS): 0.02,
    "device_type = 'flagship_android'": 0.04,
    "device_type = 'ios'": 0.05,
    "ad_category IN ('gaming', 'entertainment')": 0.03,
    "content_type = 'lockscreen'": 0.02,
}
HISTORY_WEIGHT = 0.5
SESSION_DIVISOR_SEC = 6000
MAX_SESSION_BONUS = 0.05
PROPENSITY_RANGE = (0.005, 0.95)


def click_propensity(noise: str = "0D") -> str:
    """Compute the rule-based click probability of a cleaned impression. ``noise`` is added before clipping."""
    terms = [
        double(BASE_PROPENSITY),
        *(
            f"IF({condition}, {double(bonus)}, 0D)"
            for condition, bonus in BONUSES.items()
        ),
        f"{double(HISTORY_WEIGHT)} * historical_ctr",
        clip(f"session_length_sec / {SESSION_DIVISOR_SEC}", 0, MAX_SESSION_BONUS),
        noise,
    ]
    return clip(" + ".join(terms), *PROPENSITY_RANGE)
