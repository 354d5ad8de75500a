"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from quotecraft.llm import chat, passages, pieces, secrets, simhash
from quotecraft.llm.mixing import mix_sources
from quotecraft.llm.quality import QualitySettings, quality_score, train_quality
from quotecraft.llm.toxicity import ToxicitySettings, toxicity_score, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "one", "two words", "x" * 5000, "a▁b\u0000\U0001f600 \r\n\t end  "]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [words(rng, 60) for _ in range(25)]
    texts = ODD_TEXTS + base + base[:5] + [b + " " + words(rng, 1) for b in base for _ in range(4)]

    def plain(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in range(len(texts))}
    kept = simhash.one_of_each_group(documents(spark, texts).withColumn("component", F.lit("own")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks(3)
    rng = random.Random(2)
    for _ in range(3000):
        difference = sum(1 << i for i in rng.sample(range(64), 3))
        assert any(difference & m == 0 for m in masks)


def test_simhash_of_no_rows(spark):
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_pieces_equal_the_library_and_decode(spark):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(words(rng, 40) for _ in range(20)), "the international  house\n  of cards " * 20]
    plain = pieces.PieceCodec(model, pieces.PieceSettings(dropout=0))
    for text, ids in zip(texts, plain.encode(texts, list(range(len(texts)))), strict=True):
        assert (ids is None) == (text is None)
        if text and "▁" not in text:  # the library can't tell a marker in the text from a space
            assert ids.tolist() == library.encode(text)
    rows = pieces.encode_pieces(documents(spark, texts).withColumn("n_pieces", F.lit("own")), model).collect()
    assert all(r.restored for r in rows) and len(rows) == len(texts)
    varied = sum(r.n_pieces for r in rows)
    assert varied > sum(len(x) for x in plain.encode(texts, texts) if x is not None)


def test_each_occurrence_and_copy_draws_its_own_merges(spark):
    codec = pieces.PieceCodec(pieces.read_model())
    text = "international " * 400 + words(random.Random(12), 400) + " " + "long" * 30
    found = [" " + w for w in text.split()]
    ids, ends = codec.encode_words(found, codec.draws(1, len(found)))
    assert codec.encode([text], [1])[0].tolist() == ids.tolist()
    assert len({tuple(x.tolist()) for x in np.split(ids, ends[:400])[:400]}) > 20
    copies = documents(spark, [text]).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    rows = pieces.encode_pieces(copies, pieces.read_model(), keys=("doc_id", "copy")).collect()
    assert rows[0].piece_ids != rows[1].piece_ids and all(r.restored for r in rows)


def test_merging_together_equals_merging_on_a_heap(monkeypatch):
    codec = pieces.PieceCodec(pieces.read_model(), pieces.PieceSettings(dropout=0.3))
    rng = random.Random(4)
    found = [" " + w for w in words(rng, 300).split()] + [" international", " Donaudampfschiff"]
    variants = np.arange(len(found)) % 4
    together = codec.encode_words(found, variants)
    monkeypatch.setattr(pieces, "_LONG", 0)
    one_by_one = codec.encode_words(found, variants)
    assert (together[0] == one_by_one[0]).all() and (together[1] == one_by_one[1]).all()


def test_passages_inside_other_texts_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(5)
    shared = words(rng, 60)
    texts = [*ODD_TEXTS, *(words(rng, 200) for _ in range(20))]
    holders = {8, 12, 20}
    texts = [words(rng, 13 + i) + " " + shared + " " + words(rng, 40) if i in holders else t for i, t in enumerate(texts)]
    got = passages.repeated_paragraphs(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == holders
    kept = [r.passage_id for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.passage_id for r in got})
    assert sum(r.words for r in got if r.kept and r.doc_id == 8) >= 30 and not any(r.kept for r in got if r.doc_id == 20)
    assert passages.repeated_paragraphs(documents(spark, [])).count() == 0


def test_passages_in_short_lines_are_found(spark):
    rng = random.Random(9)
    for length in (6, 10):
        shared = words(rng, 60).split()
        lines = "\n".join(" ".join(shared[i:i + length]) for i in range(0, 60, length))
        texts = [f"{words(rng, 50)}\n{lines}\n{words(rng, 50)}", words(rng, 100), f"{words(rng, 31)}\n{lines}\n{words(rng, 9)}", lines]
        got = passages.repeated_paragraphs(documents(spark, texts)).collect()
        covered = [{w for r in got if r.doc_id == i for w in range(r.start, r.start + r.words)} for i in range(4)]
        assert not covered[1] and all(len(covered[i]) >= 30 for i in (0, 2, 3))


def test_similar_paragraphs_are_one_passage(spark):
    rng = random.Random(6)
    line = words(rng, 40).split()
    changed = [*line[:-1], "changed"]
    settings = passages.PassageSettings(around=60, bands=12)  # a line has one cut, at its lowest pair
    got = passages.repeated_paragraphs(documents(spark, [" ".join(line), " ".join(changed), words(rng, 40)]), settings).collect()
    first, second = ({r.passage_id for r in got if r.doc_id == i} for i in (0, 1))
    assert first == second and len(got) == 2 * len(first)


def test_paragraphs_with_a_replaced_word_are_one_passage(spark):
    rng = random.Random(10)
    paragraphs = [words(rng, 60).split() for _ in range(8)]
    changed = [[*p[:30], "replaced", *p[31:]] for p in paragraphs]
    wrapped = ["\n".join(" ".join(p[i:i + 10]) for i in range(0, 60, 10)) for p in changed]
    texts = [f"{words(rng, 30)}\n{' '.join(p)}\n{words(rng, 40)}" for p in paragraphs]
    texts += [f"{words(rng, 25)}\n{' '.join(p)}\n{words(rng, 35)}" for p in changed[:4]]
    texts += [f"{words(rng, 25)}\n\n{p}\n\n{words(rng, 35)}" for p in wrapped[4:]]
    got = {(r.doc_id, r.start): r for r in passages.repeated_paragraphs(documents(spark, texts)).collect() if r.words == 60}
    assert set(got) == {(i, 30) for i in range(8)} | {(i, 25) for i in range(8, 16)}
    assert all(got[i, 30].passage_id == got[i + 8, 25].passage_id and got[i, 30].kept > got[i + 8, 25].kept for i in range(8))


def test_chat_round_trip_with_quoted_control_strings(spark):
    # Made-up turns; some quote the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a <\\| b <\\\\| <| c"),
             (2, None, None, None), (2, 0, "assistant", ""), (3, 1, "assistant", "second"), (3, 0, "assistant", "first\n")]
    plain = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(plain.withColumn("parts", chat.text_part(F.col("text"))))
    read = rows.select("conv_id", chat.parsed_turns(F.col("formatted")).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in read} == {
        1: [t[2:] for t in turns[:2]], 2: [("", ""), ("assistant", "")], 3: [("assistant", "first\n"), ("assistant", "second")]}
    learned = {r.conv_id: r.loss_chars for r in chat.conversation_digests(rows).collect()}
    assert learned == {1: len(turns[1][3]), 2: 0, 3: 12}


def test_control_strings_split_over_text_parts_stay_text(spark):
    # Made-up texts full of pieces of the template's control strings.
    rng = random.Random(13)
    texts = ["".join(rng.choices(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "user", "\n"], k=12)) for _ in range(150)]
    turns = []
    for i, text in enumerate(texts):
        cuts = sorted(rng.choices(range(len(text) + 1), k=3))
        turns.append((i, 0, "assistant", [("text", text[a:b], None, None) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]))
    rows = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    read = {r.conv_id: [tuple(t) for t in r.t] for r in rows.select("conv_id", chat.parsed_turns(F.col("formatted")).alias("t")).collect()}
    assert read == {i: [("assistant", text)] for i, text in enumerate(texts)}
    digests = {r.conv_id: (r.turns_sha256, r.loss_sha256) for r in chat.conversation_digests(rows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests == {i: (sha(f"assistant\n{text}\n"), sha(text)) for i, text in enumerate(texts)}


def test_passages_equal_an_all_pairs_comparison(spark):
    rng = random.Random(14)
    lines = [words(rng, 40).split() for _ in range(12)]
    lines += [[w if rng.random() > 0.02 else "other" for w in rng.choice(lines[:12])] for _ in range(60)]
    grams = [{tuple(x[i:i + 5]) for i in range(36)} for x in lines]
    root = list(range(len(lines)))
    for _ in lines:
        root = [min(root[j] for j in range(len(lines)) if len(a & grams[j]) >= 0.8 * len(a | grams[j])) for a in grams]
    whole = [r for r in passages.repeated_paragraphs(documents(spark, [" ".join(x) for x in lines])).collect() if r.words == 40]
    groups = {}
    for r in whole:
        groups.setdefault(r.passage_id, set()).add(r.doc_id)
    expected = {frozenset(i for i, r in enumerate(root) if r == top) for top in root if root.count(top) > 1}
    assert {frozenset(g) for g in groups.values()} == expected


def test_chat_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "cat.png", 28 * 28 * 3), ("text", " and ", None, None), ("audio", None, "a.wav", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(turns).first()
    assert "see <|image:1|> and <|audio:2|><|im_end|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [("image", "cat.png", 3), ("audio", "a.wav", 1)]


def test_secrets_are_masked_and_other_strings_kept(spark):
    # Made-up credentials and numbers.
    rng = random.Random(7)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [*ODD_TEXTS, *(f'{words(rng, 9)} token = "{code()}" {words(rng, 5)}' for _ in range(20)),
             *(f"{words(rng, 9)} order {rng.randint(10**15, 10**16)} {words(rng, 5)}" for _ in range(20))]
    docs = documents(spark, texts).withColumn("masked", F.lit("own"))
    findings = secrets.scan_secrets(docs)
    got = {r.doc_id: r for r in secrets.mask_secrets(docs, findings).collect()}
    n = len(ODD_TEXTS)
    assert all(f'token = "{secrets.MASK}"' in got[i].text and got[i].n_chars == len(got[i].text) for i in range(n, n + 20))
    assert all(got[i].text == texts[i] for i in [*range(n), *range(n + 20, n + 40)])
    assert secrets.scan_secrets(documents(spark, ODD_TEXTS)).count() == 0


def test_every_kind_of_secret_is_masked(spark):
    # Made-up credentials; none was ever in use.
    rng = random.Random(11)
    code = lambda n: "".join(rng.choices("ABCDEFGHJKabcdefghjk23456789", k=n))
    pem = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(code(64) for _ in range(5)) + "\n" + code(20) + "==\n-----END RSA PRIVATE KEY-----"
    secret = [("see {} here", "AKIA" + "Q7" * 8), ("key {}, old", "ghp_" + code(36)), ("Authorization: Bearer {}\nHost: a", code(9) + "." + code(9)),
              ("Authorization: Bearer {}", "abcdefghijk"), ("a\n{}\nb", pem), ("cookie {} end", f"eyJ{code(20)}.eyJ{code(30)}.{code(9)}-{code(9)}"),
              ("postgres://admin:{}@db.local/x", "p!ss:w@rd"), ("redis://:{}@cache", "short"), ('password = "{}"', "correct horse, battery!"),
              ("DB_PASSWORD={}\nPORT=1", "it's@b&d;one!"), ("Password={};Server=here", "swordfish"), ("db_password_2024: '{}'", "no\"digits"),
              ('{{"pwd": "{}", "a": 1}}', "tiny"), ('password_for_production = "{}"', "correct horse, battery"), ('client_secret = "{}"', "a8Q~x.4~bc-d.9f~")]
    plain = ["password: must have eight letters", "the bearer certificates are old", "see https://host:8080/a@b", "password = read_password(file)",
             "token type: short", "-----BEGIN PRIVATE KEY----- starts a key", "author: somebody", "part number 123456789012"]
    # The forest learns from one common kind, as it would from most texts.
    common = [f'{words(rng, 9)} token = "{code(40)}"' for _ in range(30)] + [f"order {rng.randint(10**15, 10**16)} {words(rng, 5)}" for _ in range(30)]
    docs = documents(spark, [t.format(v) for t, v in secret] + plain + common)
    got = {r.doc_id: r.text for r in secrets.mask_secrets(docs, secrets.scan_secrets(docs)).collect()}
    assert [got[i] for i in range(len(secret) + len(plain))] == [t.format(secrets.MASK) for t, _ in secret] + plain


def test_reviewed_labels_overrule_the_evidence(spark):
    # Made-up tokens: those of the test fixtures were reviewed and are no secrets.
    rng = random.Random(15)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    docs = documents(spark, [f'token = "{code()}" {words(rng, 5)}' for _ in range(60)], ["fixtures", "web"] * 30)
    reviewed = secrets.find_candidates(docs).where("doc_id < 40").withColumn("label", (F.col("path") == "web").cast("double"))
    got = secrets.scan_secrets(docs, labelled=reviewed).collect()
    assert len(got) == 60 and all(r.is_secret == (r.path == "web") for r in got)
    assert all(r.is_secret for r in secrets.scan_secrets(docs).collect())


def test_dictionary_comes_from_the_corpus(spark):
    docs = documents(spark, ["the gearbox housing fits"] * 6 + ["gearbox-housing-2024-0001 zzqyk-housing-2024-0001"])
    found = secrets.find_candidates(docs)
    covered = {r.value: r.coverage for r in secrets.with_features(found, secrets.common_words(docs, found)).collect()}
    assert covered == {"gearbox-housing-2024-0001": 14 / 25, "zzqyk-housing-2024-0001": 7 / 23}


def test_mixing_reaches_the_target_weights(spark):
    sources = ["big"] * 3000 + ["small"] * 600 + [None] * 10
    docs = documents(spark, ["text " * 4] * len(sources), sources).withColumn("rate", F.lit("own"))
    mixed = mix_sources(docs, weights={"big": 0.5, "small": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in counts and abs(counts["big"] - 1805) < 200 and abs(counts["small"] - 1805) < 200
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(3), weights={"big": 0.5, "small": 0.5}).collect())
    assert mix_sources(documents(spark, [])).count() == 0


def test_classifiers_on_rows_they_did_not_learn_from(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 40) + (" nasty rubbish " * 2 if i % 3 == 0 else " ") + words(rng, 20), float(i % 3 == 0)) for i in range(600)]
    rows += [(600 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    data = spark.createDataFrame(rows, "key long, text string, label double")
    train, test = data.where("key % 4 <> 0"), data.where("key % 4 = 0 or label is null")
    toxic = train_toxicity(train, ToxicitySettings(l1=2.0))
    scored = test.withColumn("score", toxicity_score(F.col("text"), toxic)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == (r.label > 0) for r in scored if r.label is not None]) > 0.95
    assert train_toxicity(train.where("false")).intercept < 0

    noisy = data.withColumn("text", F.when(F.col("label") > 0, F.regexp_replace("text", " ", " ## ")).otherwise(F.col("text")))
    settings = QualitySettings(slots=4096)
    model = train_quality(noisy, noisy.where("key % 4 <> 0"), settings)
    scored = noisy.where("key % 4 = 0 or label is null").withColumn("score", quality_score(F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == (r.label > 0) for r in scored if r.label is not None]) > 0.95
