"""Line-first quality rules: judge every line, drop the bad ones, reject documents that lose too much.

A document is read once, in Arrow batches; nothing is shuffled, so any skew between sources or
copies is harmless.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .common import slices, table, texts

SYMBOLS = b"#*$%&|<>"
SPACE_BYTES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character

# Words that stand between the items of a menu.
SEPARATORS = (b"|", b">", "›".encode(), "»".encode(), "•".encode(), "·".encode())
# Ends of sentences, in several scripts.
SENTENCE_END = re.compile("[.!?:;]|…|。|！|？".encode())
# Texts around the content of a page, not content: notices, prompts and calls to act.
BOILERPLATE = re.compile(
    rb"(?i)\b(?:cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|enable javascript|javascript is (?:disabled|required)"
    rb"|sign up for our newsletter|subscribe to our|click here|share on (?:facebook|twitter)|back to top|skip to (?:main )?content|lorem ipsum)\b"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules.

    ``max_symbol_share``: symbols per word above which a line is no prose. ``min_separators`` and
    ``max_words_per_item``: a line with so many ``|``, ``>`` or bullet separators between items that
    short is navigation. ``unpunctuated_words``: a line this long without any end of a sentence is a
    list of keywords. ``max_line_repeat``: share of a line's words that equal the word before.
    ``max_lost``: share of a document's words that may stand in failed lines. ``min_words`` and
    ``max_repeat_share``: the base rules on the whole text.
    """

    max_symbol_share: float = 0.3
    min_separators: int = 2
    max_words_per_item: float = 4.0
    unpunctuated_words: int = 100
    max_line_repeat: float = 0.5
    max_lost: float = 0.5
    min_words: int = 50
    max_repeat_share: float = 0.5


def line_fault(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule that a line with words breaks, or None."""
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    separators = sum(words.count(x) for x in SEPARATORS if x in line)
    if separators >= rules.min_separators and len(words) - separators <= rules.max_words_per_item * (separators + 1):
        return "navigation"
    if symbols > rules.max_symbol_share * len(words) and symbols > 2:
        return "punctuation"
    if len(words) >= rules.unpunctuated_words and not SENTENCE_END.search(line):
        return "punctuation"
    if len(words) >= 10 and sum(map(eq, words, words[1:])) > rules.max_line_repeat * len(words):
        return "repetition"
    if len(words) <= 40 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def judge(text: bytes | None, rules: LineRules) -> tuple:
    """Counts and verdicts of one text, and the text without its failed lines."""
    text = text or b""
    words = text.split()
    n_repeat = 0
    # Only triples whose hash comes again can be repeated. They are few, so the others are never kept.
    hashes = list(map(hash, zip(words, words[1:], words[2:])))
    if len(set(hashes)) < len(hashes):
        found = Counter(hashes)
        alike = [(i, (*words[i : i + 3],)) for i, h in enumerate(hashes) if found[h] > 1]
        counts, end = Counter(triple for _, triple in alike), 0
        for i, triple in alike:
            if counts[triple] > 1:
                n_repeat += i + 3 - max(end, i)
                end = i + 3
    lines = text.split(b"\n")
    filled = [x for x in lines if x and not x.isspace()]
    lost, kept = 0, []
    for line in lines:
        own = line.split()
        if own and line_fault(line, own, rules):
            lost += len(own)
        else:
            kept.append(line)
    failed = len(words) < rules.min_words or n_repeat > rules.max_repeat_share * len(words)
    return (
        len(words),
        len(text.translate(None, SPACE_BYTES + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)),
        n_repeat,
        lost,
        failed,
        not failed and lost <= rules.max_lost * len(words),
        b"\n".join(kept),
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
VERDICTS = ["base_failed", "kept"]


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), with_clean_text: bool = True) -> DataFrame:
    """``docs`` plus the measures, ``base_failed``, ``kept`` and, if wanted, ``clean_text``.

    Every row stays and is judged by its own text alone, so repeated rows get equal verdicts. A null
    or empty text has no words and is not kept. Columns of ``docs`` named like a result are replaced.
    """
    results = [*MEASURES, *VERDICTS, *["clean_text"] * with_clean_text]
    docs = docs.drop(*results)
    kinds = [LongType()] * len(MEASURES) + [BooleanType()] * 2 + [StringType()] * with_clean_text
    schema = StructType([*docs.schema.fields, *map(StructField, results, kinds)])
    arrow = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2 + [pa.string()] * with_clean_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(zip(*(judge(x, rules) for x in texts(batch.column("text")))))
            made = [pa.array(v, pa.binary()).cast(t) if t == pa.string() else pa.array(v, t) for v, t in zip(found, arrow)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *results])

    return docs.mapInArrow(run, schema)


def keep_good(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their failed lines removed; the columns of ``docs``."""
    judged = judge_documents(docs, rules).where("kept")
    return judged.withColumn("text", judged["clean_text"]).select(*docs.columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, with_clean_text=False).drop("text")
