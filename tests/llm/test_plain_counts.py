"""Text counts and word-count scores against plain computations of their definitions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clockwatch.llm import hidden_markov, line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(rng: random.Random) -> str:
    """Random words, marks and white space, made up for these tests."""
    parts = ["a", "Bee", "É", "#*", "<b>", "x|y", " ", " ", "end."]
    return "".join(rng.choice(parts) + rng.choice([" ", "\n", "\t", "\n\n", "\r\n", ""]) for _ in range(rng.randrange(60)))


def test_line_quality_counts():
    rng = random.Random(5)
    for text in ["", "\n", *(made_up_text(rng) for _ in range(300))]:
        found, words, seen, repeated = line_quality.assess(text, False), WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"] == repeated


def test_base_scores(spark):
    rng = random.Random(6)
    texts = {i: made_up_text(rng) for i in range(40)} | {40: None, 41: "", 42: "never seen"}

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        return [*WORD.findall(lowered), None]  # None is the end

    counts = Counter(token for i, text in texts.items() if i % 3 for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    rows = hidden_markov.score(docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        used = tokens(texts[row.doc_id])
        want = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (distinct + 1))) for token in used)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(used), sum(t in counts for t in used), total)
        assert row.base_score == pytest.approx(want)
