"""The text operators against brute force, the tokenizers' own libraries and exact round trips, on odd small rows.

All texts, addresses and numbers in here are made up for the tests.
"""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import archives, bpe_codec, chat, decontamination, near_duplicates, personal_data, quality, sharding, token_counts, toxicity

ODD = [
    None, "", " ", "\n\n", "one", "two words", "The same  text, the same text\twith İ ß é\u0301 ﬁ 中文字 😀 words words words",
    "a<|endoftext|>b </s> <unk> ▁x ▁▁ y", "don't we'll I'M 123 4.5 ###", "x" * 3000, "na " * 2000, "word\u3000gap\x1cend\x85 \u0301z",
]


def rows(spark, texts, start=0):
    made = [(start + at, text, -1, "kept") for at, text in enumerate(texts)]
    return spark.createDataFrame(made, "doc_id long, text string, n_tokens long, Token_IDs string")


@pytest.fixture(scope="session")
def folder():
    return os.environ["TOKENIZER_DIR"]


@given(st.text(alphabet=st.sampled_from("aehnort .\n▁é中😀T"), max_size=40))
@settings(max_examples=150, deadline=None)
def test_prefix_counts_are_exact_at_every_prefix(text):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = COUNTERS.setdefault("own", None) or COUNTERS.update(own=token_counts.PrefixCounter(file)) or COUNTERS["own"]
    library = COUNTERS.setdefault("library", None) or COUNTERS.update(library=SentencePieceProcessor(model_file=file)) or COUNTERS["library"]
    assert counter.counts(text).tolist() == [len(library.encode(text[:n])) for n in range(len(text) + 1)]


COUNTERS: dict = {}


def test_token_counts_and_budgets(spark, folder):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(folder, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    prefix = token_counts.F.col("prefix_tokens")
    found = token_counts.add_prefix_tokens(rows(spark, ODD), file).select(
        "text", token_counts.token_count(prefix).alias("all"), token_counts.fitting_chars(prefix, 5).alias("fits"),
    ).collect()
    for text, total, fits in found:
        assert total == len(library.encode(text or ""))
        assert len(library.encode((text or "")[:fits])) <= 5


def test_encoding_equals_the_library(spark, folder):
    from tokenizers import Tokenizer

    file = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = bpe_codec.add_round_trip(rows(spark, ODD), file)
    assert found.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_growing_by_a_shard_moves_rows_only_into_it(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump(keys, 40), sharding.jump(keys, 41)
    assert set(after[before != after]) == {40}
    assert abs((before != after).mean() - 1 / 41) < 0.005
    dealt = spark.range(3000).union(spark.range(5)).withColumn("shard", sharding.shard_of(sharding.F.col("id"), 7))
    slots = sharding.number_slots(dealt, "shard", "id").groupBy("shard").agg(sharding.F.sort_array(sharding.F.collect_list("slot"))).collect()
    assert all(found == list(range(len(found))) for _, found in slots)


def test_slots_have_no_gaps_over_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    dealt = spark.range(1000).selectExpr("id", "int(id % 3) as shard")
    found = sharding.number_slots(dealt, "shard", "id").toPandas()
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])


def test_matches_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(["a", "B", "c", "de", "é"], draw.integers(0, 60))) for _ in range(60)] + [None, "", "a" * 500]
    items = [" ".join(draw.choice(["a", "b", "c", "de", "é"], n)) for n in (3, 4, 5, 6, 12, 14)] + [None, "", "a b c"]
    items += ["x, " + texts[0], "a b c"]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for number, item in enumerate(items):
        words = split.findall((item or "").lower())
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(number)
    given_items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (1 << 20, 60):
        monkeypatch.setattr(decontamination, "PASS_CHARS", limit)
        found = decontamination.add_matches(rows(spark, texts), given_items).collect()
        assert len(found) == len(texts)
        for row in found:
            words, hit, owners = split.findall((row.text or "").lower()), set(), set()
            for window, numbers in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        owners |= numbers
            assert (row.n_words, row.hit_words, row.item_ids) == (len(words), sorted(hit), sorted(owners))


def test_removing_matches_leaves_clean_texts(spark):
    passage = "This passage of the test set has more than ten words in it."
    docs = rows(spark, ["Before. " + passage + " After.", "clean text", None])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [r.text for r in decontamination.remove_matches(docs, items).orderBy("doc_id").collect()] == ["Before. . After.", "clean text", None]


def brute_groups(texts, size, percent):
    sets = {}
    for key, text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[key] = {tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return group, {key: len(found) for key, found in sets.items()}


@pytest.mark.parametrize("small", [0, 10])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small)
    draw = np.random.default_rng(2)
    texts = list(ODD)
    for size in (80, 150, 300):
        base = [f"w{n}" for n in draw.integers(0, 5000, size)]
        for changes in [0, 0, 1, 1, 2, 3, 4, 5, 6, 8, 12] * 2:
            words = list(base)
            for at in draw.integers(0, size, changes):
                words[at] = f"new{draw.integers(10**6)}"
            texts.append(" ".join(words).upper() if changes == 1 else " ".join(words))
    given_rows = rows(spark, texts, start=100)
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(given_rows).collect()}
    group, sizes = brute_groups([(100 + at, text) for at, text in enumerate(texts)], 3, 85)
    assert {key: row.component_id for key, row in found.items()} == group
    assert {key: row.n_shingles for key, row in found.items()} == sizes


def test_pairs_on_one_template_are_linked_in_large_buckets(spark):
    draw = np.random.default_rng(3)
    template, texts = [f"w{n}" for n in range(400)], []
    for number in range(70):
        places = draw.permutation(78)[:10] * 5 + 1
        for twin in range(1 + (number < 30)):  # twins have the last two changes in common, which takes them over the threshold
            words = list(template)
            for at in [*places[4 * twin:4 * twin + 4], *places[8:]]:
                words[at:at + 2] = [f"own{number}-{at}", f"more{number}-{at}"]
            texts.append(" ".join(words))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows(spark, texts)).collect()}
    group, _ = brute_groups(list(enumerate(texts)), 3, 85)
    assert 60 <= len(set(group.values())) < len(texts)
    assert found == group


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(rows(spark, ["x"]).where("false")).count() == 0


def test_connected_finds_the_smallest_id_along_a_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(10, 40)] + [(3, 90), (90, 91)], "a long, b long")
    assert {r.id: r.root for r in near_duplicates.connected(links).collect()} == {**{n: 10 for n in range(11, 41)}, 90: 3, 91: 3}


@given(st.text(alphabet=st.sampled_from("\\#<>/: abnrtu\n")), st.text(alphabet=st.sampled_from("\\#<>/turn: a\n")))
@settings(deadline=None)
def test_turns_read_back(role, text):
    out, start, end = chat.render(role, text + "</turn>\n### x: ")
    assert chat.parse(out + out) == [(role, text + "</turn>\n### x: ")] * 2
    assert chat.read_until(out[start:end] + chat.CLOSE, 0, chat.CLOSE)[0] == text + "</turn>\n### x: "


def test_conversation_digests(spark):
    turns = [(1, 1, "assistant", "yes \\"), (1, 0, "user", None), (2, None, None, "x"), (1, 2, "assistant", "### a: </turn>"), (2, None, None, "x")]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(made).collect()}
    whole = "user\n\nassistant\nyes \\\nassistant\n### a: </turn>\n"
    learned = "yes \\### a: </turn>"
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (2, 0)
    assert chat.conversation_digests(made.where("false")).count() == 0


def arc(version, payloads):
    """A made-up ARC file with one HTTP response for each payload."""
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    about = f"{version} 0 test\n{fields}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about
    for payload in payloads:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        out += f"\nhttp://example.org/a b 192.0.2.7 20200102030405 text/html {'200 - - 0 t.arc ' if version == 2 else ''}{len(block)}\n".encode() + block
    return out + b"\n"


def test_archives_are_converted_and_read_back(spark, scratch):
    large, latin = b"WARC/1.1\r\n\r\n" * 100, "Stra\u00dfe".encode("latin-1") * 300
    files = [arc(1, [large, b"", b"small"]), gzip.compress(arc(2, [large, latin, b"small"])), arc(1, [])]
    archive = spark.createDataFrame([(f,) for f in files] + [(None,)], "content binary")
    archives.write_warc(archives.arc_records(archive), f"{scratch}/warc", archives.F.col("record_id"))
    found = archives.read_warc(spark, f"{scratch}/warc").collect()
    stored = [r for r in found if r.headers["WARC-Type"] == "response"]
    assert Counter(bytes(r.payload) for r in stored) == Counter([large, latin, b"", b"small", b"small"])
    assert all(r.headers["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(r.payload).hexdigest() for r in stored)
    (again,) = [r for r in found if r.headers["WARC-Type"] == "revisit"]
    (first,) = [r for r in stored if bytes(r.payload) == large]
    assert again.headers["WARC-Refers-To"] == first.headers["WARC-Record-ID"] < again.headers["WARC-Record-ID"] or \
        again.headers["WARC-Record-ID"] < first.headers["WARC-Record-ID"]
    assert again.headers["WARC-Target-URI"] == "http://example.org/a b"
    assert again.headers["WARC-Date"] == "2020-01-02T03:04:05Z"


def test_statistics_and_learned_rules(spark):
    draw = np.random.default_rng(4)
    good = [" ".join(f"w{n}" for n in draw.integers(0, 10**6, 80)) for _ in range(150)]
    bad = [text.replace(" ", " ### ") for text in good[:60]]
    texts = good + bad
    docs = rows(spark, texts)
    labels = spark.createDataFrame([(at, int(at < 150)) for at in range(len(texts))], "doc_id long, quality int")
    rules = quality.learned_rules(docs, labels)
    kept = quality.add_statistics(docs).select("doc_id", quality.keeps(rules).alias("kept")).collect()
    assert all(row.kept == (row.doc_id < 150) for row in kept)
    assert quality.learned_rules(docs, labels.where("false")) == []
    text = "a b c a b c\n x \nq\n x \n \n#$"
    odd = quality.add_statistics(rows(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert [odd[0][n] for n in quality.STATISTICS] == [10, 11, 2, 0, 1, 6]
    assert all(odd[at][n] == 0 for at in (1, 2) for n in quality.STATISTICS)


def test_toxicity_is_learned_and_scores_whole_texts(spark):
    draw = np.random.default_rng(6)
    plain = lambda: [f"w{n}" for n in draw.integers(0, 300, draw.integers(5, 400))]
    texts, labels = [], []
    for at in range(400):
        words = plain()
        if at % 4 == 0:
            words[-1] = f"nasty{'xyz'[at % 3]}"
        texts.append(" ".join(words))
        labels.append(int(at % 4 == 0))
    network = toxicity.train(texts[:300], np.array(labels[:300]))
    found = toxicity.add_toxicity(rows(spark, [*texts[300:], *ODD]), network).orderBy("doc_id").collect()
    right = [(row.score >= 0.5) == bool(label) for row, label in zip(found, labels[300:])]
    assert np.mean(right) > 0.95
    assert all(0 <= row.score <= 1 for row in found)


def test_slopes_of_the_toxicity_network():
    windows = toxicity.Windows(toxicity.pa.array(["some rude words here", "kind words"]))
    network = toxicity.Network(windows.hash[:3])
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    truth = np.array([1.0, 0.0])

    def loss():
        odds = network.forward(network.inputs(windows)[0], windows.words)
        return np.mean(np.log1p(np.exp(-odds * (2 * truth - 1))))

    slopes = network.slopes(windows, truth)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        before = weight[at]
        weight[at] = before + 1e-4
        high = loss()
        weight[at] = before - 1e-4
        assert (high - loss()) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-2, abs=1e-6)
        weight[at] = before


def test_personal_data_patterns_equal_plain_expressions():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = np.random.default_rng(8)
    parts = ["a@b.co", "@", "x.y@", "@c", ".", "1.2.3.4", "300.1.1.1", " ", "-", "4111 1111 1111 1111", "+1 (974) 555-3436", "+", "é", "q" * 70 + "@z.de"]
    for _ in range(400):
        text = "".join(draw.choice(parts, 8))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if k == "email" or personal_data.plausible(k, m[0])]
        assert list(personal_data.pattern_spans(text)) == want


def test_personal_data_network_adds_other_spellings(spark):
    draw = np.random.default_rng(9)
    word = lambda: "".join(draw.choice(list("aeinrst"), 6))
    made = []
    for at in range(240):
        digits = "".join(map(str, draw.integers(0, 10, 10)))
        value = [f"{word()}@{word()}.org", f"+1 ({digits[:3]}) {digits[3:6]}-{digits[6:]}"][at % 2]
        made.append(" ".join([*(word() for _ in range(12)), value, *(word() for _ in range(12))]))
    tagger = personal_data.train(made)
    texts = [f"{word()} {word()} (974) 555-3436 {word()} {word()}", *ODD]
    found = personal_data.add_personal_data(rows(spark, texts), tagger).orderBy("doc_id").collect()
    assert [(s.kind, texts[0][s.start:s.end]) for s in found[0].added_spans] == [("phone", "(974) 555-3436")]
    clean = personal_data.mask_personal_data(rows(spark, [*texts, made[0]]), tagger).orderBy("doc_id").collect()
    assert "<phone>" in clean[0].text and clean[1].text is None and "<email>" in clean[-1].text
    assert personal_data.train(["nothing here", ""]) is None


def test_personal_data_is_found_whole_at_every_place_in_a_window():
    draw = np.random.default_rng(10)
    word = lambda: "".join(draw.choice(list("aeinrst"), 6))
    made = [" ".join([*(word() for _ in range(20)), f"{word()}.{word()}@{word()}.org", *(word() for _ in range(20))]) for _ in range(400)]
    tagger, span = personal_data.train(made), "tessan.rinate at sentia dot org"
    before, after = " ".join(word() for _ in range(60)), " ".join(word() for _ in range(40))
    for place in range(150, 150 + personal_data.WINDOW):
        text = f"{before[:place]} {span} {after}"
        ((_, added),) = personal_data.all_spans(tagger, [text])
        assert [text[a:b] for _, a, b in added] == [span], place


def test_two_kinds_of_junk_give_two_rules(spark):
    plain = " ".join(f"word{n}" for n in range(60))
    made = [(plain, 1)] * 80 + [(f"{plain} {'#$% ' * 40}", 0)] * 40 + [(plain.upper(), 0)] * 40
    docs = spark.createDataFrame([(at, f"{text} n{at}") for at, (text, _) in enumerate(made)], "doc_id long, text string")
    labels = spark.createDataFrame([(at, good) for at, (_, good) in enumerate(made)], "doc_id long, quality int")
    rules = quality.learned_rules(docs, labels)
    assert len(rules) >= 2
    stated = quality.add_statistics(docs)
    kept = {r.doc_id: r.kept for r in stated.select("doc_id", quality.keeps(rules).alias("kept")).collect()}
    features = stated.select("doc_id", *[quality.F.expr(f"double({sql})").alias(name) for name, sql in quality.FEATURES.items()]).collect()
    for row in features:  # a plain loop over the ordered list
        fired = any(all(row[n] >= bound if sign == ">=" else row[n] <= bound for n, sign, bound in rule) for rule in rules)
        assert kept[row.doc_id] == (not fired)
    assert [kept[at] for at in range(len(made))] == [good == 1 for _, good in made]


def test_cutting_is_the_same_in_one_pass_and_in_several(spark, monkeypatch):
    words = [f"w{n}" for n in range(20)]
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, " ".join(words[8:]))], "item_id long, text string")
    made = [f"before {' '.join(words)} after", "clean text", None, ""]
    docs = spark.createDataFrame([(t, "x") for t in made], "text string, hit_words string")
    once = sorted(decontamination.remove_matches(docs, items).collect(), key=str)
    monkeypatch.setattr(decontamination, "PASS_CHARS", 20)
    assert sorted(decontamination.remove_matches(docs, items).collect(), key=str) == once
    assert {r.text for r in once} == {"before  after", "clean text", None, ""} and once[0].hit_words == "x"


def test_a_million_digits_are_searched_quickly():
    import time

    began = time.process_time()
    assert not list(personal_data.pattern_spans("7" * 1_000_000))
    assert time.process_time() - began < 5


def test_models_reach_workers_without_the_package(tmp_path):
    """A session in another folder, without this package on the workers' path, applies all three kinds of models."""
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    code = f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
sys.path.insert(0, {root!r})
from strata.llm import decontamination, personal_data, toxicity
docs = spark.createDataFrame([(1, "mail a.b@c.example or 192.0.2.1 now"), (2, "nice words")], "doc_id long, text string")
labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
assert toxicity.add_toxicity(docs, toxicity.trained_on(docs, labels)).count() == 2
assert "<email>" in personal_data.mask_personal_data(docs, personal_data.trained_on(docs)).orderBy("doc_id").first().text
assert decontamination.remove_matches(docs, docs.selectExpr("doc_id as item_id", "text")).where("text = ''").count() == 2
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
