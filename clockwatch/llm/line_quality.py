"""Line-first cleaning: judge every line, drop the bad ones, then judge the document.

A line is removed if it is

* without a sentence end: no word of it ends in terminal punctuation;
* navigation: a large share of its words are separators such as ``|`` or ``>``;
* noise: a large share of its words carry runs of symbols or exclamation marks,
  or repeat the word before them;
* boilerplate: a short line with a phrase that sites repeat on every page.

A document is rejected if the removed lines hold more than half of its
characters.  Blank lines never count.  An empty or null text loses nothing
and is kept by these rules; callers that want a minimum length use the word
count, which is returned with the other counts.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MOST_LOST = 0.5
MOST_SEPARATORS = 0.1
MOST_NOISE = 0.3
BOILERPLATE_WORDS = 30

SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»)\]]*(?:[ \t\v\f\r]|$)")
SEPARATOR = re.compile(r"(?:^|[ \t])(?:[|>»›·•]|->|::)(?=[ \t]|$)")
NOISE = re.compile(r"[#*$%&]{2,}|!{2,}")
# Phrases that web sites repeat on every page.
BOILERPLATE = re.compile(
    r"javascript|cookies?\b|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|lorem ipsum|click here|sign (?:up|in)\b|log ?in\b|subscribe|read more|share this",
    re.IGNORECASE,
)

RESULT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, n_lines: bigint, n_removed_lines: bigint, lost_share: double,"
    " kept: boolean, cleaned_text: string>"
)


def line_fails(line: str) -> bool:
    """Whether one line with at least one word breaks a rule."""
    if not SENTENCE_END.search(line):
        return True
    words = line.split()
    if len(SEPARATOR.findall(line)) > MOST_SEPARATORS * len(words):
        return True
    stutters = sum(map(str.__eq__, words, words[1:]))
    if len(NOISE.findall(line)) + stutters > MOST_NOISE * len(words):
        return True
    return len(words) <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None


def repeated_words(words: list) -> int:
    """Words inside a window of eight that occurs more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(end, start)
            end = start + WINDOW
    return covered


def assess(text: str, with_text: bool) -> dict:
    """Counts and verdict of one text."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(SPACES)]
    failed = {line for line in set(filled) if line_fails(line)}
    total = sum(map(len, filled))
    lost = sum(len(line) for line in filled if line in failed)
    share = lost / total if total else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(filled) - len(set(filled)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(filled),
        "n_removed_lines": sum(line in failed for line in filled),
        "lost_share": share,
        "kept": share <= MOST_LOST,
        "cleaned_text": "\n".join(x for x in lines if x not in failed) if with_text else None,
    }


def add_line_quality(
    df: DataFrame, text_col: str = "text", result_col: str = "quality", with_text: bool = False
) -> DataFrame:
    """Add a struct column with the counts and verdict of each text.

    ``with_text`` also fills ``cleaned_text``, the text without its removed
    lines.  A column already named ``result_col`` is replaced.
    """

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        rows = [assess(text or "", with_text) for text in texts.to_pylist()]
        return pa.array(rows, pa.struct([
            *((name, pa.int64()) for name in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                "n_removed_lines",
            )),
            ("lost_share", pa.float64()), ("kept", pa.bool_()), ("cleaned_text", pa.string()),
        ]))

    # Marked so that a filter on the result doesn't have every text judged twice.
    return df.withColumn(result_col, judged.asNondeterministic()(F.col(text_col)))
