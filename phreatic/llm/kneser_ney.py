"""Interpolated Kneser-Ney character models, stored in sorted hash arrays.

An n-gram's hash is its symbols read as a number in base 2**16. This rolling hash is collision-free up to
``MAX_ORDER`` symbols. A bit shift gives the hash of the context, and a bit mask gives the hash of a suffix.
"""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.llm.shipping import DistributedTable, distribute_table
from phreatic.llm.texts import map_characters, lengths_to_offsets
from phreatic.operators.relational import join_lookup, union_all
from phreatic.sources.files import materialize

SYMBOL_BITS = 16
MAX_ORDER = 64 // SYMBOL_BITS

_SEPARATOR_SYMBOL = ord(" ")
_UNUSED_SYMBOLS = range(0xD800, 0xE000)


def hash_ngrams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes of all texts and the number of n-grams per text.

    Letters are lowercased, and each run of other characters collapses to one separator. Each text is left-padded
    with separators and terminated by one, so a text without letters has no n-grams.
    """
    padding = " " * max(order - 1, 1)
    symbols = map_characters(
        "".join(f"{padding}{text} " for text in texts), _char_to_symbol, np.uint16
    )
    starts = lengths_to_offsets([len(padding) + len(text) + 1 for text in texts])[:-1]
    is_padding = np.zeros(len(symbols), bool)
    is_padding[starts[:, None] + np.arange(len(padding))] = True
    is_separator = symbols == _SEPARATOR_SYMBOL
    is_target = ~(is_separator & np.roll(is_separator, 1))
    keep_mask = is_target | is_padding
    symbols = symbols[keep_mask].astype(np.uint64)
    hashes = symbols.copy()
    for lag in range(1, order):
        hashes[lag:] |= symbols[:-lag] << np.uint64(SYMBOL_BITS * lag)
    return hashes[is_target[keep_mask]], np.add.reduceat(
        is_target, starts, dtype=np.int64
    )


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SEPARATOR_SYMBOL
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << SYMBOL_BITS
        else _UNUSED_SYMBOLS[code_point % len(_UNUSED_SYMBOLS)]
    )


@dataclass(frozen=True)
class SortedHashLookup:
    """Lookup table backed by binary search over sorted ``hashes``."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), from order 1 up."""

    shares: list[SortedHashLookup]
    leftovers: list[SortedHashLookup]

    @classmethod
    def from_counts(
        cls, hashes: np.ndarray, counts: np.ndarray, order: int
    ) -> "CharacterModel":
        """Estimate all orders from the counts of the distinct highest-order n-grams."""
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        counts = counts[sort_indices]
        discounted_probs, backoff_weights = [], []
        for length in range(order, 0, -1):
            n_singletons = (counts == 1).sum()
            n_doubletons = (counts == 2).sum()
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_indices, n_successors = np.unique(
                _context_hashes(hashes), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs.insert(
                0,
                SortedHashLookup(
                    hashes,
                    ((counts - discount) / totals[context_indices]).astype(np.float32),
                ),
            )
            backoff_weights.insert(
                0,
                SortedHashLookup(
                    contexts, (discount * n_successors / totals).astype(np.float32)
                ),
            )
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            hashes, counts = np.unique(
                _suffix_hashes(hashes, length - 1), return_counts=True
            )
        return cls(discounted_probs, backoff_weights)

    def probabilities(self, hashes: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = np.full(len(hashes), 2.0**-SYMBOL_BITS)
        for length, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers, strict=True), start=1
        ):
            ngrams = _suffix_hashes(hashes, length)
            probability = (
                discounted_probs.get(ngrams, 0.0)
                + backoff_weights.get(_context_hashes(ngrams), 1.0) * probability
            )
        return probability

    def surprises(self, hashes: np.ndarray) -> np.ndarray:
        return -np.log2(self.probabilities(hashes))


@dataclass(frozen=True)
class MappedModel:
    """One language's surprisal terms in a distributed table, with a row slice per ``(length, of_context)``."""

    table: DistributedTable
    rows: dict[tuple[int, bool], slice]

    @cached_property
    def terms(self) -> dict[tuple[int, bool], SortedHashLookup]:
        hashes = self.table.mapped("hash", np.uint64)
        bits = self.table.mapped("bits", np.float64)
        return {
            key: SortedHashLookup(hashes[row_slice], bits[row_slice])
            for key, row_slice in self.rows.items()
        }

    def surprises(self, hashes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(hashes))
        for (length, of_context), bits in self.terms.items():
            ngrams = _suffix_hashes(hashes, length)
            total += bits.get(_context_hashes(ngrams) if of_context else ngrams, 0.0)
        return total


def build_mapped_models(counts: DataFrame, order: int) -> dict[str, MappedModel]:
    """Build one model per language, in alphabetical order.

    Terms are estimated and sorted in Spark and distributed as files, so the models can be of any size.
    """
    group_cols = ["lang", "length", "of_context"]
    terms = materialize(compute_surprisal_terms(counts, order))
    table = distribute_table(
        terms.orderBy(*group_cols, F.col("hash") < 0, "hash").select("hash", "bits")
    )
    slices_by_language, start = defaultdict(dict), 0
    for language, length, of_context, size in (
        terms.groupBy(group_cols).count().orderBy(group_cols).collect()
    ):
        slices_by_language[language][length, of_context] = slice(start, start + size)
        start += size
    return {
        language: MappedModel(table, row_slices)
        for language, row_slices in slices_by_language.items()
    }


def compute_surprisal_terms(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the ``CharacterModel`` of each language in Spark, expressed as additive surprisal terms.

    ``counts`` holds the count ``n`` per ``lang`` and ``gram``. Each order multiplies the lower-order probability
    by the context's backoff weight, and by a gain if the n-gram was observed. A symbol's surprisal is therefore
    the sum of ``bits``, over every ``length``, of the terms whose ``hash`` matches its n-gram (or its context,
    when ``of_context`` is true).
    """

    def hash_suffix(length: int) -> Column:
        return F.col("gram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)

    def select_terms(
        df: DataFrame, length: int, key_col: str, factor_col: str
    ) -> DataFrame:
        group_cols = [
            F.lit(length).alias("length"),
            F.lit(key_col == "context").alias("of_context"),
        ]
        return df.select(
            "lang",
            *group_cols,
            F.col(key_col).alias("hash"),
            (-F.log2(factor_col)).alias("bits"),
        )

    counts_by_order = [counts]
    for length in reversed(range(order)):
        counts_by_order.insert(
            0,
            counts_by_order[0]
            .groupBy("lang", hash_suffix(length).alias("gram"))
            .agg(F.count("*").alias("n")),
        )
    probs = counts_by_order[0].withColumn("probability", F.lit(2.0**-SYMBOL_BITS))
    terms = [select_terms(probs, 0, "gram", "probability")]
    discount = F.expr(
        "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2) AS discount"
    )
    for length, ngram_counts in enumerate(counts_by_order[1:], start=1):
        ngrams = ngram_counts.withColumns(
            {
                "context": F.shiftrightunsigned("gram", SYMBOL_BITS),
                "suffix": hash_suffix(length - 1),
            }
        )
        totals = ngrams.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), F.count("*").alias("kinds")
        )
        contexts = join_lookup(
            totals, ngram_counts.groupBy("lang").agg(discount), "lang"
        )
        lower_order_probs = probs.selectExpr(
            "lang", "gram AS suffix", "probability AS lower"
        )
        probs = materialize(
            join_lookup(
                join_lookup(ngrams, contexts, ["lang", "context"]),
                lower_order_probs,
                ["lang", "suffix"],
            )
            .withColumn("leftover", F.expr("discount * kinds / total"))
            .withColumn(
                "probability", F.expr("(n - discount) / total + leftover * lower")
            )
            .selectExpr(
                "lang",
                "gram",
                "context",
                "leftover",
                "probability",
                "probability / leftover / lower AS gain",
            )
        )
        terms += [
            select_terms(probs, length, "gram", "gain"),
            select_terms(probs, length, "context", "leftover").distinct(),
        ]
    return union_all(terms)


def _context_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(SYMBOL_BITS)


def _suffix_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    return hashes & np.uint64((1 << SYMBOL_BITS * length) - 1)
