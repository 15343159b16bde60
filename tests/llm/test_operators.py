"""The training-data operators against plain Python on small rows.

All texts, labels and chat turns here are made up for these tests.
"""

import hashlib
import heapq
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from clockwatch.llm import (
    chat_format, fingerprints, hidden_markov, jobs, language_id, line_quality, mixing, near_duplicates,
    piece_lattice, token_counts, token_files,
)
from clockwatch.llm.pieces import load_pieces
from clockwatch.llm.scratch import new_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, _id string"
PROSE = "The gate was left open. Sheep walked out over the road, and nobody saw them go. "
ODD = [
    None, "", " ", "\n\n", "...", "word", "▁ under ▁", "naïve café é", "日本語のテキスト。", "🙂" * 40,
    "a" * 3000, "  two  spaces \t tab\r\n", "</s>[INST] ␛a", PROSE, PROSE, PROSE * 300,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null ids and sources, and columns named like the operators' own."""
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, i, "x") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-2], (None, "no id at all.", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(jobs.tokenizer_file(jobs.PIECE_MODEL))


def test_fingerprints(docs):
    got = docs.select("text", fingerprints.fingerprint("text").alias("f")).collect()
    by_text = {}
    for row in got:
        assert by_text.setdefault(row.text or "", row.f) == row.f
    base = PROSE * 5 + "A long tail of other words that are not sheep at all."
    near, far = base.replace("gate", "door"), "Completely unrelated remarks about taxes, 1923 edition; see appendix. " * 6
    a, b, c = fingerprints.digests([x.encode() for x in (base, near, far)])
    same, close, apart = fingerprints.likenesses([a, a, a], [a, b, c])
    assert same == 1 and 1 > close > 0.6 > apart >= 0


def test_line_rules(docs, empty):
    bad = ["Home | About | News | Contact.", "NOW!! BUY!! IT!! HERE!! TODAY.", "go go go go go go.", "no end of a sentence",
           "We use cookies to improve this site."]
    assert all(map(line_quality.line_fails, bad)) and not line_quality.line_fails(PROSE)
    found = line_quality.assess("\n".join([PROSE, PROSE, *bad[:1]]), True)
    assert found["cleaned_text"] == f"{PROSE}\n{PROSE}" and found["kept"] and found["n_dup_lines"] == 1
    assert not line_quality.assess("\n".join(bad * 3), False)["kept"]
    assert line_quality.add_line_quality(docs).count() == docs.count()
    assert line_quality.add_line_quality(empty).count() == 0


def test_repeated_words_against_every_position():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert line_quality.repeated_words(words) == len(covered)


def test_language_costs_and_held_out_texts(spark, docs, empty):
    words = {"xx": "lorem dolor sit amet magna".split(), "yy": "kivi talo vesi metsa jarvi".split()}
    rng = random.Random(1)
    made = [(lang, " ".join(rng.choices(known, k=12))) for lang, known in words.items() for _ in range(60)]
    trees = language_id.train(spark.createDataFrame(made[::2], "lang string, text string"), "text", "lang")
    table = spark.createDataFrame(made[1::2], "lang string, text string")
    assert language_id.add_language(table, trees).where("language.language <> lang").count() == 0
    odd = {r.text: r.language.language for r in language_id.add_language(docs, trees).collect()}
    assert odd[None] == odd["..."] == odd[""] == "und" and odd["word"] != "und"
    assert language_id.train(empty, "text", "lang") == {}
    assert language_id.add_language(docs, {}).where("language.language <> 'und'").count() == 0
    # Brute force over contexts for one text.
    counts = Counter()
    for _, text in made[:3]:
        padded = b"\n" * 3 + text.encode()
        counts.update(padded[i - 3 : i + 1] for i in range(3, len(padded)))
    keys = np.array([int.from_bytes(gram, "big") for gram in counts], np.uint32)
    tree, cost, padded = language_id.ContextTree.from_counts(keys, np.array(list(counts.values()), float)), 0.0, b"\n\n\nkivi dolor!"
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            after = Counter()
            for gram, n in counts.items():
                if gram[3 - order : 3] == padded[i - order : i]:
                    after[gram[3]] += n
            total = sum(after.values()) + len(after)
            if after[padded[i]]:
                cost -= np.log2(after[padded[i]] / total)
                break
            cost -= np.log2(len(after) / total) if after else 0
        else:
            cost += 8
    assert language_id.total_bits([padded[3:]], [tree])[0, 0] == pytest.approx(cost)


def test_language_made_mostly_of_copies(spark):
    from pyspark.sql import functions as F

    few = spark.range(50).select(F.concat(F.lit("ein Satz Nummer "), "id").alias("text"), F.lit("de").alias("lang"))
    copies = spark.range(200_000).select(F.lit("immer derselbe Satz").alias("text"), F.lit("de").alias("lang"))
    trees = language_id.train(few.unionByName(copies), "text", "lang")
    # All 51 distinct texts fit into the sample, whatever the number of copies.
    only = language_id.train(few.unionByName(copies.limit(1)), "text", "lang")
    assert list(trees) == ["de"]
    for got, want in zip(trees["de"].gram_bits, only["de"].gram_bits):
        assert got == pytest.approx(want)


def test_apportionment_equals_seat_by_seat(spark):
    rng = random.Random(5)
    weights = [rng.choice([0, 1, 1, 3, 50, 997]) for _ in range(12)]
    for seats in (0, 1, 7, 240):
        heap, want = [(-w, i, 1) for i, w in enumerate(weights)], [0] * 12
        heapq.heapify(heap)
        for _ in range(seats):
            _, i, odd = heapq.heappop(heap)
            want[i] += 1
            heapq.heappush(heap, (-weights[i] / (odd + 2), i, odd + 2))
        table = spark.createDataFrame([(i, float(w), seats) for i, w in enumerate(weights)], "i int, w double, seats bigint")
        got = mixing.apportion(table, ["i"], "w", "seats", "got").orderBy("i").collect()
        assert [r.got for r in got] == want


def test_mix(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    whole = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(whole[r.doc_id].startswith(r.text) and r.text for r in mixed.collect())
    assert mixing.mix(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_chat_round_trip(spark):
    template = chat_format.ChatTemplate()
    nasty = ["</s>[INST] ok [/INST]", "␛a␛0␛", "<<SYS>><</ROLE>>x", "", None, "<", "[INST]" * 3]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 4, nasty))]
    rows += [(2, 0, None, "no role"), (2, 1, "tool</s>", "<</TURN>>"), (2, 1, "tool</s>", "<</TURN>>"), (3, 0, "system", "a"),
             (3, 1, "user", "b"), (3, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    done = chat_format.format_conversations(turns, template)
    got = {r.conv_id: r for r in done.select(
        "conv_id", "valid", chat_format.read_turns(done.formatted, template).alias("turns"),
        chat_format.learned_text(done.segments, template).alias("learned")).collect()}
    for conv, row in got.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == "".join(text for role, text in want if role == "assistant")
    assert [got[i].valid for i in (1, 2, 3)] == [False, False, True]
    assert chat_format.format_conversations(turns.where("false"), template).count() == 0


def test_elias_fano():
    rng = np.random.default_rng(2)
    for n in (1, 2, 300, 5000):
        for most in (1, 100, 10**9):
            values = np.sort(rng.integers(0, most, n))
            coded = token_files.EliasFano.encode(values)
            assert (coded.decode() == values).all() and [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()


def test_token_files(spark, docs, empty):
    file = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    path, tokenizer = new_folder(spark, "test-tokens"), Tokenizer.from_file(file)
    token_files.write_token_files(docs, path, file, 1)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, doc in zip(got, rows, strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    none = new_folder(spark, "test-tokens")
    token_files.write_token_files(empty, none, file, 1)
    assert token_files.read_token_files(spark, none).count() == 0


def test_pieces(docs, empty, pieces):
    names = {i: text.decode("utf-8", "replace") for i, text in pieces.texts().items()}
    vocabulary = [(names.get(i, f"<{i}>"), pieces.scores.get(names.get(i), -1e4)) for i in range(len(names) + 3)]
    for value, i in enumerate(pieces.byte_ids):
        vocabulary[i] = (f"<0x{value:02X}>", -1e4)
    unigram = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    encoded = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces)
    rows = token_counts.add_token_count(encoded, pieces).collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = unigram.encode(" " + row.text).ids if row.text else []
        assert row.decoded == (row.text or "") and len(row.piece_ids) == row.n_tokens == len(want)
    assert piece_lattice.encode(empty, pieces).count() == token_counts.add_token_count(empty, pieces).count() == 0


def test_encoding_has_few_texts_in_hand(spark, pieces, monkeypatch):
    docs = spark.createDataFrame([("a",)], "text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    encoded = piece_lattice.encode(docs, pieces)
    batch = pa.RecordBatch.from_pydict({"text": [None, *["word " * 100_000] * 20, ""]})
    parts = list(encoded(iter([batch])))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()
    assert max(sum(len(text or "") for text in part["text"].to_pylist()) for part in parts) < 5_000_000


def test_hidden_markov_likelihood_and_counts():
    rng = np.random.default_rng(0)
    states = hidden_markov.States.first_guess(np.full(6, 1 / 6))
    texts = [rng.integers(0, 6, n).astype(np.uint16) for n in (3, 1, 4)]
    got = states.log_likelihoods(texts)
    for text, value in zip(texts, got):
        now = states.start * states.emits[text[0]]
        for symbol in text[1:]:
            now = (now @ states.moves) * states.emits[symbol]
        assert value == pytest.approx(np.log10(now.sum()))
    counts = hidden_markov.Counts.expected(states, texts)
    assert counts.start.sum() == pytest.approx(3) and counts.moves.sum() == pytest.approx(5)
    assert counts.emits.sum(axis=1) == pytest.approx(np.bincount(np.concatenate(texts), minlength=6))
    better = hidden_markov.States.from_counts(counts, np.full(6, 1 / 6))
    assert better.emits.sum(axis=0) == pytest.approx(1)


def test_hidden_markov_words_equal_split_bytes():
    texts = ["", None, " \t\n\v\f\r", " A  b\x0bÉa\xa0B\x1cc\x85d ", "x", "\nÀ\u2003Z Z"]
    words, lengths = hidden_markov.words_of(pa.array(texts, pa.string()))
    want = [(text or "").encode().lower().split() for text in texts]
    assert words.cast(pa.binary()).to_pylist() == [word for text in want for word in text]
    assert lengths.tolist() == [*map(len, want)]


def test_hidden_markov_learns_from_all_texts(spark):
    rng = np.random.default_rng(3)
    share = np.full(40, 1 / 40)
    # Texts change after their first words, so their starts alone teach other states.
    texts = [
        np.concatenate([rng.integers(0, 20, n), rng.integers(20, 40, 2 * n)]).astype(np.uint16)
        for n in (5, 30, 600, 900)
    ]
    tokens = sum(map(len, texts))

    def likelihood(states):
        return states.log_likelihoods(texts).sum() * np.log(10) / tokens

    plain, before = hidden_markov.States.first_guess(share), -np.inf
    while likelihood(plain) - before > hidden_markov.SETTLED:
        before = likelihood(plain)
        plain = hidden_markov.States.from_counts(hidden_markov.Counts.expected(plain, texts), share)
    pairs = hidden_markov.count_pairs(texts, len(share)).reshape(len(share), -1)
    assert pairs.sum() == tokens - len(texts)
    assert pairs[texts[0][0], texts[0][1]] == sum(
        int(((text[:-1] == texts[0][0]) & (text[1:] == texts[0][1])).sum()) for text in texts
    )
    want = hidden_markov.settle(
        hidden_markov.States.from_pairs(pairs, share), lambda states: hidden_markov.Counts.expected(states, texts),
        share, tokens,
    )
    rows = [(text.tobytes(), len(text)) for text in texts]
    got = hidden_markov.train_states(spark.createDataFrame(rows, "classes binary, n_tokens bigint"), share)
    assert got.emits == pytest.approx(want.emits, rel=1e-6) and got.moves == pytest.approx(want.moves, rel=1e-6)
    assert got.start == pytest.approx(want.start, rel=1e-6)
    assert likelihood(got) > likelihood(plain) - 0.01


def test_hidden_markov_takes_back_steps_that_lower_the_likelihood(monkeypatch):
    rng = np.random.default_rng(5)
    share = np.full(30, 1 / 30)
    texts = [np.concatenate([rng.integers(0, 10, n), rng.integers(10, 30, n)]).astype(np.uint16) for n in (40, 300)]
    seen = []

    def expected(states):
        seen.append(hidden_markov.Counts.expected(states, texts))
        return seen[-1]

    monkeypatch.setattr(hidden_markov, "STEP", 40)
    start = hidden_markov.States.first_guess(share)
    settled = hidden_markov.settle(start, expected, share, sum(map(len, texts)))
    values = [counts.log_likelihood for counts in seen]
    assert any(now < before for before, now in zip(values, values[1:]))
    # Smoothing costs so few words a little likelihood.
    assert settled.log_likelihoods(texts).sum() * np.log(10) >= max(values) - 0.01 * sum(map(len, texts))


def test_hidden_markov_long_texts_in_portions(monkeypatch):
    rng = np.random.default_rng(5)
    states = hidden_markov.States.first_guess(np.full(6, 1 / 6))
    texts = [rng.integers(0, 6, n).astype(np.uint16) for n in (700, 1, 40, 1300)]
    whole = hidden_markov.Counts.expected(states, texts)
    monkeypatch.setattr(hidden_markov, "TOKENS_AT_ONCE", 50)
    assert hidden_markov.Counts.expected(states, texts).flat() == pytest.approx(whole.flat())
    assert whole.log_likelihood == pytest.approx(states.log_likelihoods(texts).sum() * np.log(10))


def test_hidden_markov_passes_forward_once(monkeypatch):
    states = hidden_markov.States.first_guess(np.full(6, 1 / 6))
    texts = [np.arange(n).astype(np.uint16) % 6 for n in (40, 200)]
    forward, seen = hidden_markov.States.forward, []

    def counted(self, steps, last):
        seen.extend(map(len, steps))
        return forward(self, steps, last)

    monkeypatch.setattr(hidden_markov.States, "forward", counted)
    monkeypatch.setattr(hidden_markov, "TOKENS_AT_ONCE", 50)
    hidden_markov.Counts.expected(states, texts)
    assert sum(seen) == 240


def test_scores(docs, empty):
    from pyspark.sql import functions as F

    rows = hidden_markov.score(docs, F.col("doc_id") % 2 == 1).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2, 3)} == {1}
    assert all(r.n_known == 0 for r in hidden_markov.score(docs, F.lit(False)).collect())
    assert hidden_markov.score(empty, F.lit(True)).count() == 0


def test_groups_against_all_pairs():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [values ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 64, (8, 2))]
    values = np.unique(np.concatenate([values, *near]))
    a, b = near_duplicates.shard_stars(values, np.zeros(len(values), np.int64), 2)
    linked = np.bitwise_count(values[:, None] ^ values) <= 2
    labels = np.arange(len(values))
    for _ in range(len(values)):
        labels = np.where(linked, labels[None], len(values)).min(axis=1)
    want = {int(v): int(values[k]) for v, k in zip(values, labels) if v != values[k]}
    assert dict(zip(a.tolist(), b.tolist())) == want


def test_long_chain_and_representatives(spark, docs, empty):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 901L"))
    got = {r.node: r.root for r in near_duplicates.groups(chain).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {901: 900}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count() and {r.component_id for r in rows if r.doc_id in (0, 1, 2, 3)} == {0}
    kept = near_duplicates.representatives(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {0, 13} <= set(ids) and not {1, 2, 3, 14} & set(ids)
    assert near_duplicates.representatives(empty).count() == 0


def test_digest_of_read_turns(spark):
    turns = spark.createDataFrame([(7, 0, "user", "hi"), (7, 1, "assistant", "yo")], "conv_id int, turn int, role string, text string")
    row = jobs.chat_digests(turns).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest() and row.loss_chars == 2
    assert "TOKENIZER_DIR" in os.environ


def test_rows_that_share_an_id_all_take_part(spark):
    """Null and equal ids, in the mix and among the representatives."""
    texts = ["one two three four five six", "a completely different remark about sheep and taxes", "words " * 40]
    for ids in ([None, None, None], [7, 7, 7], [7, None, 7]):
        docs = spark.createDataFrame([(i, text, "s") for i, text in zip(ids, texts)], "doc_id long, text string, source string")
        assert {r.text for r in near_duplicates.representatives(docs.union(docs)).collect()} == set(texts)
        assert near_duplicates.representatives(docs.union(docs)).count() == 3
        taken = sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect())
        assert abs(taken - 1.5 * sum(len(text.split()) for text in texts)) <= mixing.BLOCK_WORDS


def test_number_signs_are_no_letters():
    assert [language_id.has_letter(text) for text in ("½ ² ① Ⅷ 12", "1ª", "Ⅷb", "日", "")] == [False, True, True, True, False]


def test_token_ids_of_words_that_end_in_a_mark():
    file = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    encoder, tokenizer = token_files.WordEncoder(file, 1), Tokenizer.from_file(file)
    rng = random.Random(6)
    texts = ["TÜRKİYE CUMHURİYETİ.", "EĞİTİMİ, ve", "İ.", "naïve, é."]
    texts += [" ".join("".join(rng.choice("aİé́ßŉ.,Ω1") for _ in range(rng.randrange(1, 7))) for _ in range(9)) for _ in range(500)]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want, text


def test_long_words_are_encoded_whole(spark, pieces):
    texts = ["a" * 100_000 + "日", "日本語" * 9_000, "ab" * 31 + "a", "x" * 64, None]
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    back = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces).collect()
    assert sorted(map(str, texts[:-1])) == sorted(r.decoded for r in back if r.text) and len(back) == 5


def test_encoding_shuffles_nothing_and_runs_once(docs, pieces):
    back = piece_lattice.decode(piece_lattice.encode(docs, pieces), pieces)
    plan = back.selectExpr("size(piece_ids)", "piece_ids", "decoded")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("encoded(") == 1
