"""Token counts without token ids: dynamic programming over a trie of words.

A batch's distinct words form a trie.  Each node holds the best score of any
segmentation of its prefix, and the number of tokens in it, computed once from
the nodes above it however many words share the prefix.  Word ends store their
counts, and a text's count is the sum over its words.

The trie is walked in sorted order, so only the path to the current node is in
memory besides the words' counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockwatch.llm.pieces import Pieces, pretokens

TEXTS_AT_ONCE = 2_000


def trie_counts(words: set[str], pieces: Pieces) -> dict[str, int]:
    """Tokens of each word in its best segmentation; on equal scores the longer last piece wins."""
    scores, longest, unknown = pieces.scores.get, pieces.longest, pieces.unknown_score
    best, tokens = [0.0], [0]
    counts, path = {}, ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = None, 0
            for start in range(max(0, end - longest), end):
                score = scores(word[start:end])
                if score is not None and (top is None or best[start] + score > top):
                    top, count = best[start] + score, tokens[start] + 1
            if scores(word[end - 1]) is None and (top is None or best[-1] + unknown > top):
                top, count = best[-1] + unknown, tokens[-1] + len(word[end - 1].encode())
            best.append(top)
            tokens.append(count)
        counts[word], path = tokens[-1], word
    return counts


def add_token_count(
    df: DataFrame, pieces: Pieces, text_col: str = "text", result_col: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of each text; null and empty texts have none.

    A column already named ``result_col`` is replaced.
    """
    table = df.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            words = [pretokens(text or "") for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
            counts = trie_counts(set().union(*words), table.value)
            out += [sum(map(counts.__getitem__, text)) for text in words]
        return pa.array(out, pa.int64())

    return df.withColumn(result_col, counted(F.col(text_col)))
