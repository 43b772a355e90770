"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and one bit
per failed rule. A policy is a versioned set of rules, so judging by another policy, or
asking what a rule alone rejects, reads bits and no texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.insults import ORDINARY, WORDS
from asset_insights.llm.words import PLAIN, as_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_abusive")

_SYMBOLS = b"#*$%&|<>"
_CONTINUED = bytes(range(0x80, 0xC0))
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_LOWER = bytes(c for c in range(256) if not 97 <= c <= 122)
#: Quotes, dashes, blanks and other signs beyond ASCII that can touch a word.
_WIDE_SIGNS = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\xa0-\xbf]")


class Rule(NamedTuple):
    """``fails`` is true for documents that break the rule; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: Callable[[], Column]


RULES = (
    Rule(0, "too_short", lambda: F.col("n_words") < 50),
    Rule(1, "repeats_itself", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words"))),
    Rule(3, "symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule(4, "repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule(5, "shouting", lambda: F.col("n_upper") > F.col("n_lower")),
    # Two insults in a text of any length. Only ledgers written earlier have this bit.
    Rule(6, "two_insults", lambda: F.lit(False)),
    # As the next, with ordinary words counted alone. Only ledgers written earlier have this bit.
    Rule(7, "abusive", lambda: F.lit(False)),
    # One word in 200, and not just a single one: long texts can quote an insult or two.
    Rule(8, "insulting", lambda: (F.col("n_abusive") >= 2) & (200 * F.col("n_abusive") >= F.col("n_words"))),
)

#: The rules of each policy version.
POLICIES = {
    1: ("too_short", "repeats_itself"),
    2: ("too_short", "repeats_itself", "word_length", "symbols", "repeated_lines", "shouting", "two_insults"),
    3: ("too_short", "repeats_itself", "word_length", "symbols", "repeated_lines", "shouting", "abusive"),
    4: ("too_short", "repeats_itself", "word_length", "symbols", "repeated_lines", "shouting", "insulting"),
}
LATEST = max(POLICIES)


def _repeat_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            covered[first : first + 3] = covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def _spellings(words: Iterable[str]) -> frozenset[bytes]:
    """Words as they stand in a text whose ASCII letters are lower-cased, with accents of either case and form."""
    return frozenset(
        unicodedata.normalize(form, case(word)).encode().translate(PLAIN)
        for word in words for case in (str.lower, str.capitalize, str.upper) for form in ("NFC", "NFD"))


def _insults(text: bytes, abusive: frozenset[bytes], ordinary: frozenset[bytes]) -> int:
    """Insults in a text; ordinary words are among them if a clear one is there."""
    found = [word for word in (text if text.isascii() else _WIDE_SIGNS.sub(b" ", text)).translate(PLAIN).split() if word in abusive]
    return 0 if ordinary.issuperset(found) else len(found)


def _measure(text: bytes, abusive: frozenset[bytes], ordinary: frozenset[bytes]) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), len(b"".join(words).translate(None, _CONTINUED)), len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), _repeat_words(words),
        len(text.translate(None, _NOT_UPPER)), len(text.translate(None, _NOT_LOWER)),
        _insults(text, abusive, ordinary),
    )


def measured(text: str | Column, abusive: Iterable[str] = WORDS, ordinary: Iterable[str] = ORDINARY) -> Column:
    """All ``MEASURES`` of a text in one pass over it; a null text counts as empty.

    Words stand between ASCII white space. Lengths are in code points. A repeated line has a
    word and equals an earlier line of the text. The ``ordinary`` words of ``abusive`` count as insults only in
    texts that have another one.
    """
    known, plain = _spellings(abusive), _spellings(ordinary)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [_measure(text.as_py() or b"", known, plain) for text in batch]
            columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))

    return measure(as_bytes(text))


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ID, measurements, and ``failures`` with the bit of each broken rule."""
    rows = docs.select(F.col(id_column), measured(text_column).alias("m")).select(id_column, "m.*")
    return rows.withColumn("failures", failure_bits(rules))


def failure_bits(rules: tuple[Rule, ...] = RULES) -> Column:
    """The bits of broken rules, from columns named as the measures."""
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return bits


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in names)


def passes(policy: int = LATEST) -> Column:
    """Whether a ledger row breaks none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: int = LATEST, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: documents that break it, and those that it alone rejects.

    Documents are first counted by their bits, so only the few combinations that occur are
    compared with the rules.
    """
    chosen = [(r.name, 1 << r.bit) for r in rules if r.name in POLICIES[policy]]
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("broken")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in chosen]))
    return (
        counts.select("broken", "n", each.alias("r")).groupBy("r.rule").agg(
            F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_broken"),
            F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_rejected_alone"))
    )


def accepted(docs: DataFrame, text_column: str = "text", policy: int = LATEST) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    row = docs.select(F.struct("*").alias("row"), measured(F.col(text_column)).alias("m"))
    return row.select("row", "m.*").withColumn("failures", failure_bits()).where(passes(policy)).select("row.*")
