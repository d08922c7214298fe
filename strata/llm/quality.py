"""Learned decision lists over text statistics.

Each document gets counts that poor text drives up: symbols, capitals,
repeated lines and repeated word windows. From labelled documents, sequential
covering learns one rule after another: conditions are added while they make
the rule purer, the last ones are taken off again where held-back rows show no
use for them, and the rows that the rule covers are set aside. The list comes
out as one ordered Spark conditional expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from strata.functions.shipping import ship_by_value
from strata.llm.columns import add_columns, texts_of
from strata.llm.words import BASE, Words, mix
from strata.sources.parquet import read_table

#: What rules may put a threshold on, as SQL over the statistics.
FEATURES = {
    "symbols per letter": "n_symbols / greatest(word_chars, 1)",
    "capitals per letter": "n_capitals / greatest(word_chars, 1)",
    "letters per word": "word_chars / greatest(n_words, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines": "n_dup_lines",
    "words": "n_words",
}
#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: A rule must be right this often on the held-back rows.
PRECISION = 0.8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"]

Rule = list[tuple[str, str, float]]


def count_repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def statistics(piece: pa.RecordBatch, text: str) -> list[pa.Array]:
    words = Words(piece.column(piece.schema.get_field_index(text)))
    size, data = len(words.offsets) - 1, words.data

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])

    starts_character = (data & 0xC0) != 0x80
    white = (data == 32) | ((data >= 9) & (data <= 13))
    values, first = words.windows(3)
    keys = mix(values + words.text[first].astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(keys)
    same, twice = keys[order][1:] == keys[order][:-1], np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    repeated = first[order[twice]]
    inside = np.zeros(len(words.hash), bool)
    for k in range(3):
        inside[repeated + k] = True
    columns = [
        words.counts(), per_text(starts_character & ~white), per_text(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))),
        per_text((data >= 65) & (data <= 90)), [count_repeated_lines(t) for t in texts_of(piece, text)],
        np.bincount(words.text[inside], minlength=size),
    ]
    return [pa.array(c, pa.int64()) for c in columns]


def add_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``), ``n_capitals``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in three-word windows that the text has at least twice).

    A NULL text counts as empty; existing columns of these names are replaced.
    """
    return add_columns(df, text, [StructField(n, LongType()) for n in STATISTICS], lambda: lambda piece: statistics(piece, text))


def fires(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for name, sign, bound in rule:
        out &= rows[name] >= bound if sign == ">=" else rows[name] <= bound
    return out


def grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition that gains most information until only bad rows are covered or none gains."""
    rule, covered = [], np.ones(len(bad), bool)
    while len(rule) < 4 and bad[covered].any() and not bad[covered].all():
        share, best = np.log2(bad[covered].mean()), (1e-9, None)
        for name, values in rows.items():
            for bound in np.unique(np.quantile(values[covered & bad], np.linspace(0, 1, 33))):
                for sign, hit in ((">=", covered & (values >= bound)), ("<=", covered & (values <= bound))):
                    right = (hit & bad).sum()
                    if right and (gain := right * (np.log2(right / hit.sum()) - share)) > best[0]:
                        best = gain, (name, sign, float(bound))
        if best[1] is None:
            break
        name, sign, bound = best[1]
        # halfway to the nearest good row outside, so that rows like the covered ones fall inside
        good = rows[name][covered & ~bad]
        beyond = good[good < bound] if sign == ">=" else good[good > bound]
        if len(beyond):
            bound = (bound + float(beyond.max() if sign == ">=" else beyond.min())) / 2
        rule.append((name, sign, bound))
        covered = fires(rule, rows)
    return rule


def worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """The share of bad rows among those covered, a little lower where few are."""
    hit = fires(rule, rows)
    return (hit & bad).sum() / (hit.sum() + 2.0)


def learn(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """The rules for bad rows, in the order in which they were learned."""
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 0
    def part(mask: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[mask] for name, values in rows.items()}

    left = np.ones(len(bad), bool)
    while bad[left & ~held].sum() >= 5 and len(rules) < 20:
        rule = grow(part(left & ~held), bad[left & ~held])
        check, truth = part(left & held), bad[left & held]
        if not rule or not len(truth):
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: worth(r, check, truth))
        if worth(rule, check, truth) < PRECISION:
            break
        rules.append(rule)
        left &= ~fires(rule, rows)
    return rules


def keeps(rules: list[Rule]) -> Column:
    """An ordered conditional: false at the first rule that fires, else true."""
    listed = None
    for rule in rules:
        fired = F.expr(" and ".join(f"({FEATURES[name]}) {sign} {bound!r}D" for name, sign, bound in rule))
        listed = F.when(fired, False) if listed is None else listed.when(fired, False)
    return F.lit(True) if listed is None else listed.otherwise(True)


def base_fault() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learned_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Rules from at most ``sample`` labelled documents (``quality`` 0 is bad), chosen by the hash of their id.

    Documents with a base fault are left out, as that already decides them.
    Without labels there are no rules.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(sample)
    known = add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).where(~base_fault())
    found = known.orderBy(F.xxhash64("doc_id")).select("quality", *[F.expr(f"double({sql})") for sql in FEATURES.values()]).toPandas()
    rows = {name: found.iloc[:, at + 1].to_numpy(float) for at, name in enumerate(FEATURES)}
    return learn(rows, found["quality"].to_numpy() == 0) if len(found) else []


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics of every document, whether a base limit fails, and whether the learned list keeps it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    rules = learned_rules(docs, read_table(spark, source_dir, "labels"))
    return add_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_fault().alias("base_failed"), (~base_fault() & keeps(rules)).alias("kept"),
    )


ship_by_value(__name__)
