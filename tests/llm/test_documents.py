"""Corpus operators on documents against plain recomputations of what they promise."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, language, licenses, mixing, packing, personal_data, sharding, simhash, token_counts
from tessera.llm.spans import matches

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def components(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_shards(docs, texts, none):
    got = by_id(sharding.shard_documents(docs))
    assert len(got) == len(texts)
    slots = defaultdict(list)
    for i, text, *_ in texts:
        row, raw = got[i], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert row["grown_shard"] in (row["shard"], 40)
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(40))
    assert sharding.shard_documents(none).count() == 0


def test_shard_weights_and_moves(spark):
    keys = spark.range(20_000).withColumn("shard", sharding.rendezvous_shard(F.col("id"), {0: 1, 1: 3, 2: 0}))
    share = {r["shard"]: r["count"] / 20_000 for r in keys.groupBy("shard").count().collect()}
    assert set(share) == {0, 1} and abs(share[1] - 0.75) < 0.02
    moved = keys.withColumn("new", sharding.rendezvous_shard(F.col("id"), {0: 1, 1: 3, 7: 1})).where("shard <> new")
    assert [r[0] for r in moved.select("new").distinct().collect()] == [7]
    assert abs(moved.count() / 20_000 - 0.2) < 0.02


def test_exact_copies(docs, texts, none):
    groups = defaultdict(list)
    for i, text, *_ in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    for capacity in (1_000_000, 3):  # the directory doubles several times for the smaller buckets
        got = by_id(exact_dedup.exact_copies(docs, capacity))
        assert len(got) == len(texts)
        for text, members in groups.items():
            keep = min(members)[1]
            for _, i in members:
                assert tuple(got[i]) == (i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_copies(none).count() == 0


def test_directory_splits_full_buckets(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    slots, bits = exact_dedup.directory(keys, 80)
    held = keys.withColumn("slot", exact_dedup.leading_bits(F.col("key"), bits)).join(slots, "slot").groupBy("bucket", "depth").count().collect()
    assert sum(r["count"] for r in held) == 5000 and max(r["count"] for r in held) <= 80
    assert len({r["depth"] for r in held}) > 1


def simple_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, texts, none):
    prints = {i: simple_fingerprint(text, 4) for i, text, *_ in texts if i != 403}
    prints[403] = simple_fingerprint("word " * 10, 4)
    ids = sorted(prints)
    least = components(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    got = by_id(simhash.near_copy_groups(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", least[i]) for i in ids}
    assert simhash.near_copies(none).count() == 0


@pytest.mark.parametrize("distance,block", [(4, 2048), (4, 16), (2, 2048), (0, 2048)])
def test_linked_fingerprints_lose_no_link(spark, distance, block):
    rng = np.random.default_rng(distance + block)
    values = set()
    for centre in rng.integers(-2 ** 63, 2 ** 63 - 1, 12):
        for _ in range(40):
            value = int(centre)
            for bit in rng.integers(0, 64, rng.integers(0, 6)).tolist():
                value ^= (1 << int(bit)) - (1 << 64) * (bit == 63)
            values.add(value)
    ids = sorted(values)
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in ids], "id long"), distance, block).collect()
    assert all(near(r["a"], r["b"]) or distance for r in found)
    assert components(ids, [tuple(r) for r in found]) == components(ids, [(a, b) for a in ids for b in ids if a < b and near(a, b)])


def test_mix(docs, texts, none):
    rows = by_id(mixing.mix_documents(docs))
    sizes, source, total = {}, {}, Counter()
    for i, text, _, s in texts:
        sizes[i], source[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), s
        total[s] += sizes[i]
    order = sorted(total, key=lambda s: (s is None, s))
    weight, left, target = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, float(sum(total.values())), {}
    open_ = set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * total[s]}
        for s in full or open_:
            target[s] = 3.0 * total[s] if full else level * weight[s]
        left -= sum(3 * total[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for i, row in rows.items():
        assert (row["size"], row["source_size"]) == (sizes[i], total[source[i]])
        assert row["target"] == pytest.approx(target[source[i]])
        assert row["taken"] in {k * sizes[i] for k in range(4)}
        taken[source[i]] += row["taken"]
    for s in order:
        largest = max((sizes[i] for i in sizes if source[i] == s and sizes[i] < 20_000), default=0)
        assert abs(taken[s] - target[s]) <= max(largest, 30_000 * (s == "c")), s
    assert rows == by_id(mixing.mix_documents(docs.repartition(3)))
    assert mixing.mix_documents(none).count() == 0


def simple_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(kinds) for m in re.finditer(p, text or "") if good(m[0]))


def test_personal_data(spark, docs, none):
    # Every address and number below is made up for this test.
    plain = ["a.b@c.de, x@y z@q.w.e@r.t", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 0 0",
             "+1 (499) 555-2485 +49 30 1234567 +1 2", "é😀 +12345678901 é a@b.c", "9" * 30_000, "a" * 200_000 + "@b", "1-" * 20_000, None, "", "a@b.c%x@d.e-"]
    seeds = [f"word{i} please ring +4930{i:07d} today" for i in range(40)] + ["never please ring 0305559999 today", "once 0305559999 upon"]
    rows = list(enumerate(plain + seeds))
    got = by_id(personal_data.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    for i, text in rows:
        base = simple_personal_data(text)
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in base]
        assert [got[i][f"n_{k}"] for k in personal_data.KINDS] == [sum(s[1] == n for s in base) for n in range(4)], text
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(filter(None, got[i]["spans"].split(",")))
    at = len(plain) + 40
    assert (got[at]["spans"], got[at + 1]["spans"]) == ("phone:18:28", "phone:5:15")
    assert all(r["spans"] == "" for r in personal_data.personal_data_report(docs).collect())
    assert personal_data.personal_data_report(none).count() == 0


def found_spans(spark, texts):
    """The texts of the spans that each of `texts` has."""
    rows = by_id(personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)))
    spans = [[s.split(":") for s in rows[i]["spans"].split(",") if s] for i in range(len(texts))]
    return [[text[int(a):int(b)] for _, a, b in own] for text, own in zip(texts, spans)]


def test_identifiers_are_found_whole(spark):
    # Every address and number below is made up for this test.
    unseen = ["030 555 99 99", "(017) 555-7713", "anna at mail dot de", "bert (at) mail.example (dot) org", "0305559999", "030/555.99-98",
              "DE00 1234 0000 1234 0000 00", "AB-1234-CD", "longusername1234", "9a" * 40]
    texts = [f"word{i} please ring +4930{i:07d} today" for i in range(80)]
    got = found_spans(spark, texts + [f"never please ring {x}{end} today" for x in unseen for end in ("", ".")])
    assert got[80:] == [[x] for x in unseen for _ in range(2)]


def test_identifiers_in_lists_and_at_the_start(spark):
    # Every number below is made up for this test.
    lists = [f"Phone: +4930{i:07d}\nFax: +4931{i:07d}\nMobile: +4932{i:07d}" for i in range(40)]
    starts = [f"+4933{i:07d} answers" for i in range(40)]
    got = found_spans(spark, lists + starts + ["Phone: 0305551111\nFax: 0305552222\nMobile: 0305553333", "0305554444 answers", "in 2021 Fax: 0305555555"])
    assert got[80:] == [["0305551111", "0305552222", "0305553333"], ["0305554444"], ["0305555555"]]


def test_finds_lead_to_further_finds(spark):
    # Every number below is made up for this test.
    texts = [f"word{i} please ring +4930{i:07d} a{i}" for i in range(30)]
    unseen = [f"never please ring 030555{i:04d} b{i}" for i in range(65)]
    again = [f"once 030555{i:04d} upon" for i in range(8)] + ["once 0409999999 upon", "order 0409999998 came"]
    got = found_spans(spark, texts + unseen + again)
    assert got[30:] == [[f"030555{i:04d}"] for i in [*range(65), *range(8)]] + [["0409999999"], []]


def test_places_of_many_matches(spark):
    text = "é ab, cab " * 3000 + "tail"
    row = spark.createDataFrame([(text,)], "text string").select(matches(F.col("text"), F.lit("ab")).alias("m")).first()["m"]
    ends = [m.span() for m in re.finditer("ab", text)]
    assert [(m["start"], m["end"]) for m in row] == ends and {m["match"] for m in row} == {"ab"}
    assert [m["before"] for m in row] == [text[a:b] for a, b in zip([0] + [e for _, e in ends], [s for s, _ in ends])]
    assert row[-1]["after"] == " tail"


def test_licences(spark, none):
    texts = ["Licensed under CC BY-NC 4.0. All rights reserved", "all\nrights-reserved ALL RIGHTS RESERVED general public license", "", None,
             "Released under the MIT License.", "É cc by cc by ücc by", "GNU General Public License, version 3", "licensed to the public", "cc by " * 3000]
    rows = list(enumerate(texts))
    got = by_id(licenses.licence_report(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(p := phrase.split())] == p]
        starts = [k for k, _ in places]
        assert tuple(got[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))), text
        assert set(got[i]["base_labels"].split(",")) <= set(got[i]["labels"].split(",")) | {""} and 0 <= got[i]["score"] <= 1
    assert got[0]["labels"] == "cc-by,cc-by-nc-4.0,reserved" and got[4]["labels"] == "mit" and got[6]["labels"] == "gpl,gpl-3"
    assert got[7]["labels"] == "" and licenses.licence_report(none).count() == 0
    assert len(licenses.rules()) > 200


def test_least_hashed_rows_of_each_language(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 == 0, "b").otherwise("a").alias("lang"))
    hashes = defaultdict(list)
    for r in rows.withColumn("h", F.xxhash64("doc_id")).collect():
        hashes[r["lang"]].append((r["h"], r["doc_id"]))
    for sample in (1, 50, 10_000):
        got = sorted((r["lang"], r["doc_id"]) for r in language.least_hashed(rows, sample).collect())
        assert got == sorted((lang, i) for lang, all_ in hashes.items() for _, i in sorted(all_)[:sample])


def test_languages(docs, texts, none):
    got = by_id(language.identify_languages(docs))
    for i, text, lang, _ in texts:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert (got[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert 0 <= got[i]["score"] <= 1
    held = [i for i in range(160) if got[i]["held_out"]]
    assert sum(got[i]["lang_pred"] == texts[i][2] for i in held) >= 0.95 * len(held)
    assert language.identify_languages(none).count() == 0
    repeated = by_id(language.identify_languages(docs.union(docs.where("doc_id < 3"))))
    assert all(tuple(repeated[i])[1:3] == tuple(got[i])[1:3] for i in (406, 404))


def test_languages_of_long_texts_are_counted_by_whole_words():
    text = "some wörds, of 1 text " * 40
    for size in (1, 7, 64):
        parts = list(language.pieces(text, size))
        assert "".join(parts) == text and not any(a[-1].isalpha() and b[0].isalpha() for a, b in zip(parts, parts[1:]))


@needs_tokenizers
def test_token_counts(docs, texts, none):
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    model, got = token_counts.sentence_model(path), by_id(token_counts.count_tokens(docs, path))
    for i, text, *_ in texts:
        n = len(model.encode(text or ""))
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 4096)
    assert token_counts.count_tokens(none, path).count() == 0


@needs_tokenizers
def test_spliced_windows_count_as_the_whole():
    import random
    model, rng = token_counts.sentence_model(token_counts.tokenizer_file("piece_bpe_32k.model")), random.Random(3)
    for _ in range(1500):
        letters = rng.choice(["ab ", "a", "abcdefgh ", "th e  in", "éü日本 a", "\n \ta1 ", "😀a𐍈 "])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 300)))
        got = token_counts.token_count(token_counts.with_offsets(model), text, rng.choice([24, 40, 64]), rng.choice([4, 8, 11]))
        assert got == len(model.encode(text)), text


@needs_tokenizers
def test_packing(docs, texts, none):
    from tokenizers import Tokenizer
    path = token_counts.tokenizer_file("byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own, at = sorted(pieces[i], key=lambda r: r["piece"]), 0
        for k, r in enumerate(own):
            part = ids[at:at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert r["length"] == 2048 or k == 0
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // 2048)
    assert packing.pack(none, path).count() == 0


@needs_tokenizers
def test_known_words_give_the_tokenizers_ids():
    encoder = packing.WordEncoder(token_counts.tokenizer_file("byte_bpe_50k.json"))
    texts = ["a  b", " x", "x ", "\n a", "a \n b\t c", "", "  ", "a  b", "<|endoftext|> a <|endoftext|> b<|endoftext|>c", "a\x1c b", "don't  we 'll",
             " \n", "é è  ü", "a b\n\nc d", "a b\n", "a b ", "x y\n z"]
    for _ in range(2):
        for text, ids in zip(texts, encoder.ids(texts)):
            assert ids == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_packing_plan_places_every_piece_once():
    for counts in ({1: 5000, 2048: 3}, {700: 1000}, {1000: 7, 24: 3, 512: 9, 1500: 2, 548: 2}, {}):
        seen, sequences = Counter(), defaultdict(int)
        for length, first, last, each, sequence, _ in packing.packing_plan(counts, 2048):
            for n in range(first, last + 1):
                seen[length, n] += 1
                sequences[sequence + (n - first) // each] += length
        assert seen == Counter({(length, n): 1 for length, c in counts.items() for n in range(c)})
        assert max(sequences.values(), default=0) <= 2048
