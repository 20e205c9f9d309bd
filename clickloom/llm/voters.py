"""Weak voters (labelling functions) for toxicity: built-in lexicons, regexes and lexicons mined from labelled text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from clickloom.llm.words import Words, mix_hash, text_chunks
from clickloom.runtime import scratch_tables

# Common abusive English terms, by category.
LEXICONS = {
    "name_calling": "idiot idiots moron morons imbecile loser losers fool clown jerk creep scum scumbag dumbass",
    "belittling": "stupid dumb pathetic worthless useless ignorant brainless incompetent",
    "disgust": "disgusting trash garbage filth filthy vile repulsive vermin",
    "profanity": "fuck fucking shit bullshit bitch asshole bastard crap",
}
# Regexes for abusive language, in RE2 syntax.
PATTERNS = {
    "addressed_insult": r"(?i)\byou(?: are|'re)? (?:such )?(?:an? )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "threat": r"(?i)\b(?:kill yourself|(?:kill|hurt|destroy) you|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch)",
    "shouting": r"(?:[A-Z]{3,}[ !]+){3}[A-Z]{3,}!",
}
MINED_LEXICONS = 8
MIN_LIFT = 20
# Minimum support for treating a word as either toxic or benign.
MIN_OCCURRENCES = 3
# Minimum fraction of a text's words that must match for a lexicon to fire, so text length alone cannot trigger it.
MIN_FREQUENCY = 0.001
# Match frequency thresholds for two additional voters that pool all lexicons.
POOLED_FREQUENCY_THRESHOLDS = (0.004, 0.01)


@dataclass(frozen=True)
class Voters:
    """Sorted word and stem hashes, a lexicon membership matrix with one row per hash, and the regex patterns."""

    words: np.ndarray
    lists: np.ndarray
    patterns: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_mined: int = 2000,
    ) -> "Voters":
        """Build voters from the given lexicons and patterns, plus lexicons mined from texts with a boolean ``label``.

        Up to ``max_mined`` words and stems that are at least ``MIN_LIFT`` times as frequent in toxic texts are assigned
        round-robin to ``MINED_LEXICONS`` lexicons. Seed lexicon words that are common in clean texts, perhaps in
        another language, are removed.
        """
        seed_words = Words.of(pa.array(list(lexicons.values()), pa.string()))
        mined_hashes, benign_hashes = _mine_discriminative_words(
            labelled_df, seed_words.hashes, max_mined
        )
        keep_mask = ~np.isin(seed_words.hashes, benign_hashes)
        vocab, vocab_idx = np.unique(
            np.concatenate([seed_words.hashes[keep_mask], mined_hashes]),
            return_inverse=True,
        )
        membership = np.zeros((len(vocab), len(lexicons) + MINED_LEXICONS), np.int8)
        membership[
            vocab_idx,
            np.concatenate(
                [
                    seed_words.owners[keep_mask],
                    len(lexicons) + np.arange(len(mined_hashes)) % MINED_LEXICONS,
                ]
            ),
        ] = 1
        return cls(vocab, membership, tuple(patterns.values()))

    @property
    def count(self) -> int:
        """The total number of voters."""
        return (
            self.lists.shape[1] + len(POOLED_FREQUENCY_THRESHOLDS) + len(self.patterns)
        )

    def listed(self, words: Words) -> np.ndarray:
        """Return the positions of lexicon matches among words with stems. A word and its stem count as one match."""
        prefilter = np.zeros(2**16, bool)
        prefilter[self.words.astype(np.uint16)] = True
        candidate_idx = np.flatnonzero(prefilter.take(words.hashes.astype(np.uint16)))
        positions = candidate_idx[np.isin(words.hashes[candidate_idx], self.words)]
        return positions[np.diff(positions // 2, prepend=-1) > 0]

    def vote(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a vote matrix with one row per text and a 1 for each voter that flags it as toxic."""
        positions = self.listed(words)
        hits = np.zeros((len(texts), self.lists.shape[1]))
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        doc_lengths = np.maximum(words.counts // 2, 1)[:, None]
        np.add.at(
            hits,
            doc_idx,
            self.lists[np.searchsorted(self.words, words.hashes[positions])],
        )
        pooled_hits = np.bincount(doc_idx, minlength=len(texts))[:, None]
        regex_votes = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns
        ]
        votes = [
            hits / doc_lengths >= MIN_FREQUENCY,
            pooled_hits / doc_lengths >= POOLED_FREQUENCY_THRESHOLDS,
            *regex_votes,
        ]
        return np.column_stack(votes).astype(np.int8)


def _mine_discriminative_words(
    labelled_df: DataFrame, seed_hashes: np.ndarray, max_mined: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of discriminative words and stems, most frequent first, and the benign ``seed_hashes``.

    In toxic texts a word counts once per distinct context (previous and next word), so duplicates of one text do not
    inflate the counts of all its words.
    """
    occurrences_df = labelled_df.select("text", "label").mapInArrow(
        _word_occurrences, "word bigint, setting int, clean bigint"
    )
    counts_df = occurrences_df.groupBy("word").agg(
        count_distinct("setting").alias("toxic"), F.sum("clean").alias("clean")
    )
    with scratch_tables(labelled_df.sparkSession, "lexicon") as store:
        counts_df = store(counts_df)
        toxic_total, clean_total = counts_df.selectExpr(
            "coalesce(sum(toxic), 0)", "coalesce(sum(clean), 0)"
        ).first()
        has_high_lift = col("toxic") / max(toxic_total, 1) >= MIN_LIFT * (
            col("clean") + 0.5
        ) / max(clean_total, 1)
        mined_df = counts_df.filter(
            has_high_lift & (col("toxic") >= MIN_OCCURRENCES)
        ).orderBy(desc("toxic"), "word")
        is_seed_word = col("word").isin(seed_hashes.view(np.int64).tolist())
        benign_df = counts_df.filter(
            is_seed_word & ~has_high_lift & (col("clean") >= MIN_OCCURRENCES)
        )
        return tuple(
            df.toArrow()["word"].to_numpy().view(np.uint64)
            for df in (mined_df.limit(max_mined), benign_df)
        )


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(
            Words.with_stems, text_chunks(batch["text"].filter(batch["label"]))
        ):
            # Insert a zero sentinel between texts so that contexts do not cross document boundaries.
            padded = np.insert(words.hashes[::2], words.bounds // 2, 0)
            positions = np.arange(len(words.hashes)) // 2 + words.owners + 1
            contexts = mix_hash(
                mix_hash(padded[positions - 1]) ^ padded[positions + 1]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "word": words.hashes.view(np.int64),
                    "setting": contexts,
                    "clean": positions * 0,
                }
            )
        clean_texts = text_chunks(batch["text"].filter(pc.invert(batch["label"])))
        clean_words = np.concatenate(
            [Words.with_stems(texts).hashes for texts in clean_texts]
        )
        hashes, counts = np.unique(clean_words, return_counts=True)
        null_contexts = pa.nulls(len(hashes), pa.int32())
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "setting": null_contexts, "clean": counts}
        )
