"""Quality rules as weak supervision.

Each rule looks at one property of a text and votes good, votes bad or
abstains. Nobody says how far a rule can be trusted: expectation-maximisation
estimates each rule's accuracy from how the rules agree over the whole
corpus, and a text is judged by the posterior probability that it is good
given all votes, not by whether it passes every rule.

Texts are read twice (once to count vote patterns, once to score) and never
shuffled; the patterns are at most 3 to the number of rules, whatever the
size of the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.words import SEPARATOR, mix, hashes, shingle_hashes, slices

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_plain_words", "n_closed_words")
SIGNAL_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">"

_SYMBOL, _UPPER, _LETTER, _CLOSING = (np.zeros(256, dtype=bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_CLOSING[list(b".,;:!?")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _signals(texts: pa.Array) -> pa.Array:
    columns = [np.zeros(len(texts), dtype=np.int64) for _ in SIGNALS]
    for part in slices(texts):
        n, rolling, inside = len(part), part.rolling(), ~SEPARATOR[part.data]
        starts, ends = part.runs(inside)
        owner = part.text_of(starts)
        codes = hashes(rolling, starts, ends)

        line_starts, line_ends = part.runs(part.data != 10)
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[worded], line_ends[worded]
        line_owner = part.text_of(line_starts)
        keys = np.unique(np.stack([line_owner.astype(np.uint64), hashes(rolling, line_starts, line_ends)]), axis=1)
        n_lines = np.bincount(line_owner, minlength=n)

        trigrams, first = shingle_hashes(codes, owner, 3)
        again = first[_repeated(mix(trigrams + owner[first].astype(np.uint64)))]
        covered = np.zeros(len(codes), dtype=bool)
        for k in range(3):
            covered[again + k] = True

        letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
        values = (
            np.bincount(owner, minlength=n),
            part.per_text(inside & ((part.data & 0xC0) != 0x80)),
            part.per_text(_SYMBOL[part.data]),
            n_lines - np.bincount(keys[0].astype(np.int64), minlength=n),
            np.bincount(owner[covered], minlength=n),
            n_lines,
            part.per_text(_UPPER[part.data]),
            part.per_text(_LETTER[part.data] & ((part.data & 0xC0) != 0x80)),
            np.bincount(owner[letters[ends] > letters[starts]], minlength=n),
            np.bincount(owner[_CLOSING[part.data[ends - 1]]], minlength=n),
        )
        for column, value in zip(columns, values):
            column[part.first : part.first + n] = value
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(SIGNALS))


def text_signals(text: Column) -> Column:
    """Counts that the rules use, as one struct (see SIGNALS); a null text counts as empty.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` lines with a word that
    equal an earlier line of the text; ``n_repeat_words`` words inside
    three-word sequences that the text has twice or more.
    """
    # Spark repeats a deterministic function for every column that uses its result.
    return F.arrow_udf(_signals, SIGNAL_TYPE).asNondeterministic()(text)


def base_failed(s: Column) -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""

    def vote(good: Column, bad: Column) -> Column:
        return F.when(good, 1).when(bad, -1).otherwise(0)

    def per_word(name: str) -> Column:
        return F.try_divide(s[name], s["n_words"])

    def per_char(name: str) -> Column:
        return F.try_divide(s[name], s["word_chars"])

    length = per_char("n_words")
    return {
        "word_length": vote((length <= 1 / 3) & (length >= 1 / 9), (length > 1 / 2.5) | (length < 1 / 12)),
        "few_symbols": vote(per_word("n_symbols") <= 0.02, per_word("n_symbols") >= 0.1),
        "mostly_letters": vote(per_char("n_letters") >= 0.9, per_char("n_letters") < 0.75),
        "words_have_letters": vote(per_word("n_plain_words") >= 0.9, per_word("n_plain_words") < 0.8),
        "mixed_case": vote(per_char("n_upper") <= 0.15, per_char("n_upper") >= 0.4),
        "sentence_marks": vote(per_word("n_closed_words").between(0.03, 0.35), (per_word("n_closed_words") > 0.5) | (per_word("n_closed_words") < 0.02)),
        "little_repetition": vote(per_word("n_repeat_words") <= 0.15, per_word("n_repeat_words") >= 0.35),
        "distinct_lines": F.when(s["n_lines"] < 4, 0).otherwise(vote(10 * s["n_dup_lines"] <= s["n_lines"], 10 * s["n_dup_lines"] >= 3 * s["n_lines"])),
    }


def estimate_weights(votes: np.ndarray, counts: np.ndarray, prior_share: float = 0.02, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Accuracies by expectation-maximisation over vote patterns.

    ``votes`` has a row per distinct pattern and ``counts`` its number of
    texts. Returns the log odds of a good text before any vote, and per rule
    the log odds that a good vote and a bad vote add. A rule looks for one kind
    of fault, so at first it is taken to pass 95 % of good texts and to see 40 %
    of bad ones; that belief counts as ``prior_share`` of the corpus, so results
    depend on shares and not on corpus size.
    """
    if not len(counts) or not counts.sum():
        return 0.0, np.zeros((votes.shape[1], 2))
    share = counts / counts.sum()
    good, bad = votes == 1, votes == -1
    belief = np.array([[0.95], [0.4]])
    right = np.repeat(belief, votes.shape[1], axis=1)
    base = 0.8
    for _ in range(rounds):
        odds = np.stack([np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1])], axis=1)
        log_odds = math.log(base / (1 - base)) + good @ odds[:, 0] + bad @ odds[:, 1]
        p = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        new = np.stack(
            [
                ((share * p) @ good + belief[0] * prior_share) / ((share * p) @ (good | bad) + prior_share),
                ((share * (1 - p)) @ bad + belief[1] * prior_share) / ((share * (1 - p)) @ (good | bad) + prior_share),
            ]
        )
        # A rule is never believed to be worse than a guess, which would turn its votes around.
        new[0] = np.clip(new[0], 0.5, 0.999)
        new[1] = np.clip(new[1], 1 - new[0], 0.999)
        base = float(np.clip((share @ p + 0.8 * prior_share) / (1 + prior_share), 0.01, 0.99))
        done = np.abs(new - right).max() < 1e-9
        right = new
        if done:
            break
    odds = np.stack([np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1])], axis=1)
    return math.log(base / (1 - base)), odds


def score_quality(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with one more column ``out``: struct of signals, ``base_failed`` and ``probability``.

    ``probability`` is the posterior that the text is good. Null and empty
    texts fail the base check. An existing column named ``out`` is replaced;
    all other columns pass through, and an empty table stays empty.
    """
    scored = docs.withColumn(out, text_signals(docs[text]))
    names = list(rule_votes(F.col(out)))
    patterns = (
        docs.select(text_signals(docs[text]).alias("s"))
        .where(~base_failed(F.col("s")))
        .groupBy(*[v.alias(k) for k, v in rule_votes(F.col("s")).items()])
        .count()
        .collect()
    )
    table = np.array([list(r) for r in patterns], dtype=np.int64).reshape(-1, len(names) + 1)
    start, odds = estimate_weights(table[:, :-1], table[:, -1])
    votes = rule_votes(F.col(out))
    terms = [F.when(votes[n] == 1, float(o[0])).when(votes[n] == -1, float(o[1])).otherwise(0.0) for n, o in zip(names, odds)]
    probability = 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(start)))))
    return scored.withColumn(out, F.col(out).withField("base_failed", base_failed(F.col(out))).withField("probability", probability))


def is_good(quality: Column, least: float = 0.5) -> Column:
    """Whether a scored text is kept."""
    return ~quality["base_failed"] & (quality["probability"] >= least)
