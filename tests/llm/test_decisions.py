"""Quality, language, benchmark overlap, shards and pseudonyms on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from made_up import prose
from stridelake.llm import language, quality
from stridelake.llm import contamination
from stridelake.llm.contamination import benchmark_overlap, clean_documents
from stridelake.llm.hashing import pieces
from stridelake.llm.pseudonyms import pseudonymize
from stridelake.llm.shards import balanced_shards
from stridelake.llm.utf8 import spaces


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def learnt(spark, good: list[str], poor: list[str]) -> quality.Model:
    table = spark.createDataFrame([(k, t, int(k < len(good))) for k, t in enumerate(good + poor)], "doc_id bigint, text string, quality int")
    return quality.train(table.drop("quality"), table.select("doc_id", "quality"))


def test_quality_counts_and_learnt_verdict(spark, docs, rows, none):
    good = [prose(k, 50) for k in range(80)]
    poor = [re.sub(" ", " $$ ", prose(k, 50)) for k in range(80, 160)]
    learn, test = slice(0, 60), slice(60, 80)
    model = learnt(spark, good[learn], poor[learn])
    unseen = spark.createDataFrame([(int(k < 20), t) for k, t in enumerate(good[test] + poor[test])], "doc_id bigint, text string")
    assert all(r.kept == bool(r.doc_id) for r in quality.quality(unseen, model).collect())
    found = quality.quality(docs, model)
    assert sorted(map(str, (tuple(r)[:7] for r in found.collect()))) == sorted(str((k, *counted(t))) for k, t, *_ in rows)
    kept = quality.good_documents(docs, model)
    assert kept.schema == docs.schema and kept.count() == found.where("kept").count()
    assert quality.quality(none, quality.train(none, none.selectExpr("doc_id", "part as quality"))).collect() == []


def test_quality_learns_words_and_does_not_depend_on_neighbours(spark):
    # Poor texts hold the same letters in words of other lengths, far behind a long common opening.
    opening = prose(999, 900) + " "
    good, poor = ([opening + " ".join(w + end for w in prose(k, 300).split()) for k in range(a, a + 60)] for a, end in ((0, "lo"), (100, "ol")))
    model = learnt(spark, good[:40], poor[:40])
    texts = good[40:] + poor[40:]
    alone = [quality.quality(spark.createDataFrame([(0, t)], "doc_id int, text string"), model).first().p_good for t in texts[::10]]
    for order in (1, -1):
        beside = spark.createDataFrame(list(enumerate(texts))[::order], "doc_id int, text string").coalesce(1)
        found = {r.doc_id: r.p_good for r in quality.quality(beside, model).collect()}
        assert [found[k] for k in range(0, len(texts), 10)] == alone
        assert all((found[k] >= 0.5) == (k < 20) for k in found)


def test_long_texts_are_counted_in_pieces():
    text = (prose(1, 3000) + "\n") * 3 + "\n \n" + "x" * 70000 + " $ \n"
    data = np.frombuffer(text.encode(), np.uint8)
    at = np.array([0, len(data)])
    whole = quality.words_of(data, at)
    cut, owner = pieces(data, at, lambda t: ~spaces(t), 5000)
    assert len(owner) > 10 and not owner.any() and all(not data[k - 1:k + 1].tobytes().isalnum() for k in cut[1:-1])
    assert len(whole.row) == len(text.split()) and {k: int(v[0]) for k, v in quality.statistics(data, at, whole).items()} == dict(zip(quality.COUNTS, (
        len(text.split()), sum(map(len, text.split())), 1, 2, 9000)))


def test_language_of_unseen_text(spark, none):
    parts = {"aa": ["ka", "to", "mi"], "bb": ["ren", "sol", "dru"], "cc": ["été", "ñu", "ka"]}
    rng = np.random.default_rng(2)
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(n))
    model = language.train(spark.createDataFrame([(text(k, 60), k) for k in parts for _ in range(8)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    unseen = [(k, text(k, 12)) for k in parts for _ in range(5)] + [("und", None), ("und", ""), ("und", "12 ... 漢"[:6])]
    found = language.languages(spark.createDataFrame(unseen, "doc_id string, text string"), model).collect()
    assert all(r.lang_pred == r.doc_id and 0 <= r.score <= 1 for r in found) and len(found) == len(unseen)
    assert language.languages(none, language.train(none.withColumn("lang", F.lit("aa")))).collect() == []


def test_copies_take_one_place_in_the_language_sample(spark):
    texts = spark.createDataFrame([(prose(k, 40), "aa") for k in range(8)], "text string, lang string")
    copied = texts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    once, often = language.train(texts), language.train(copied)
    assert np.array_equal(once.tables[0], often.tables[0]) and once.usual == often.usual


def test_benchmark_overlap_finds_windows_and_short_items(spark, docs, none):
    item = prose(50, 25)
    bench = spark.createDataFrame([(1, item), (2, "Short Item!"), (3, None), (4, "?"), (None, item)], "item_id bigint, text string")
    middle = " ".join(item.split()[5:17])
    texts = spark.createDataFrame([(1, "one two " + middle.upper().replace("É", "é").replace(" ", ", ") + " three"), (2, "a short-item b"), (3, "shorts item"), (4, None),
                                   (5, " ".join(item.split()[:9]))], "doc_id bigint, text string")
    found = {r.doc_id: r for r in benchmark_overlap(texts, bench).collect()}
    assert [(s.first, s.end) for s in found[1].spans] == [(2, 14)] and found[1]["items"] == ["", "1"]
    assert [(s.first, s.end) for s in found[2].spans] == [(1, 3)] and found[2]["items"] == ["2"]
    assert not found[3].spans and not found[4].spans and not found[5].spans and found[4].n_words == 0
    assert {r.doc_id for r in clean_documents(texts, bench).collect()} == {3, 4, 5}
    assert benchmark_overlap(none, bench).collect() == []
    assert clean_documents(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_passes_find_what_plain_comparison_finds(spark, monkeypatch):
    items = [(str(k), prose(60 + k, 6 + 4 * k)) for k in range(6)] + [("copy", prose(63, 18))]
    texts = [(k, " ".join([prose(80 + k, 5), *items[k % 7][1].split()[k // 7:k // 7 + 12], prose(90 + k, 5)])) for k in range(21)]
    want = {}
    for k, text in texts:
        own, hit, names = text.split(), set(), set()
        for name, item in items:
            w = item.split()
            for window in [w[i:i + 10] for i in range(max(len(w) - 9, 1))]:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        want[k] = hit, sorted(names)
    bench, docs = spark.createDataFrame(items, "item_id string, text string"), spark.createDataFrame(texts, "doc_id bigint, text string")
    for size in (1 << 20, 300):
        monkeypatch.setattr(contamination, "PASS_CHARS", size)
        found = benchmark_overlap(docs, bench).collect()
        assert {r.doc_id: ({i for s in r.spans for i in range(s.first, s.end)}, r["items"]) for r in found} == want
        assert {r.doc_id for r in clean_documents(docs, bench).collect()} == {k for k, (hit, _) in want.items() if not hit}


def test_shards_are_contiguous_and_balanced(docs, rows, none):
    found = sorted(balanced_shards(docs, 3).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    for shard in {r.shard for r in found}:
        assert [r.slot for r in found if r.shard == shard] == list(range(sum(r.shard == shard for r in found)))
    assert sum(r.size for r in found) == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    assert balanced_shards(none).collect() == []


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, docs):
    # All values are made up for this test.
    texts = ["pay 4111 1111 1111 1111, or 4111111111111111.", "not a card: 4111111111111112", "born 1980-02-29 or 29.02.1980, not 2023-02-30",
             "call +1 (521) 555-2373 or mail ann.b7@mail.example", "again 4111111111111111 and 10.0.200.7, not 999.1.1.1", "version 3.1.2", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r.doc_id: r for r in pseudonymize(table, "key", changed="n").collect()}
    cards = re.findall(r"\d{4}(?: ?\d{4}){3}", new[0].text)
    assert len(cards) == 2 and all(map(luhn, cards)) and cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert cards[1] in new[4].text and "10.0.200.7" not in new[4].text and "999.1.1.1" in new[4].text
    assert [new[k].text for k in (1, 5, 6, 7)] == [texts[k] for k in (1, 5, 6, 7)]
    iso, german = re.search(r"born (\S+) or (\S+), not 2023-02-30", new[2].text).groups()
    assert iso.split("-") == german.split(".")[::-1] != ["1980", "02", "29"]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or mail [a-z]{3}\.[a-z]\d@mail\.example", new[3].text) and "555-2373" not in new[3].text
    assert [new[k].n for k in range(8)] == [2, 0, 2, 2, 2, 0, 0, 0]
    assert pseudonymize(docs, "key").columns == docs.columns


def test_dates_are_permuted(spark):
    dates = spark.sql("select explode(sequence(date'1999-01-01', date'2001-12-31')) as d").select(F.col("d").cast("string").alias("text"))
    found = [r.text for r in pseudonymize(dates, "key").collect()]
    assert len(set(found)) == len(found) == 1096


def test_phone_and_card_groupings_are_found(spark):
    # All numbers are made up for this test.
    numbers = ["(555) 123-4567", "555-123-4567", "1-555-123-4567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+33123456789",
               "01 23 45 67 89", "01.23.45.67.89", "020 7946 0958", "(020) 7946 0958", "030/1234567", "3782 822463 10005", "3782-822463-10005", "+1 (521) 555-2373"]
    others = ["01.13.2020 12", "12 345 678", "0.123 0.456 0.789", "3782 822463 10006", "978-0-306-40615-7", "+10 000 000"]
    table = spark.createDataFrame([(k, f"see ({t}), or {t}.") for k, t in enumerate(numbers)] + [(100 + k, t) for k, t in enumerate(others)], "doc_id int, text string")
    new = {r.doc_id: r for r in pseudonymize(table, "key", changed="n").collect()}
    for k, t in enumerate(numbers):
        a, b = re.fullmatch(r"see \((.*)\), or (.*)\.", new[k].text).groups()
        assert a == b != t and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", t) and new[k].n == 2, (t, new[k].text)
    assert luhn(new[12].text[5:22]) and new[5].text.startswith("see (+33 ") and new[7].text.startswith("see (0")
    assert [new[100 + k].text for k in range(len(others))] == others


def test_a_number_is_linked_in_all_its_forms(spark):
    # All numbers are made up for this test.
    forms = ["+1 (521) 555-2373", "+1 521-555-2373", "+1 521 555 2373", "+15215552373", "(521) 555-2373", "1-521-555-2373"]
    london, other = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "+442079460958"], ["+1 521 555 2374", "+1 521 556 2373", "+44 20 7946 0959"]
    table = spark.createDataFrame([(t,) for t in forms + london + other], "text string")
    new = [re.sub(r"\D", "", r.text) for r in pseudonymize(table, "key").collect()]
    assert len({x[-10:] for x in new[:6]}) == 1 and len({x[-10:].lstrip("0")[-9:] for x in new[6:10]}) == 1
    assert len({x[-9:] for x in new}) == 5


def test_social_security_numbers_stay_valid(spark):
    # All numbers are made up for this test.
    texts = ["000-12-3456", "666-12-3456", "912-12-3456", "123-00-3456", "123-45-0000"]
    made = [f"{a:03d}-{b:02d}-{c:04d}" for a in (1, 665, 667, 899) for b in (1, 99) for c in (1, 5000, 9999)]
    new = [r.text for r in pseudonymize(spark.createDataFrame([(t,) for t in texts + made], "text string"), "key").collect()]
    assert new[:5] == texts and len(set(new)) == len(new)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new[5:]) and not set(new[5:]) & set(made)


def test_month_first_dates_are_permuted_apart_from_day_first_ones(spark):
    dates = spark.sql("select explode(sequence(date'1800-01-01', date'1803-12-31')) d union all select explode(sequence(date'2196-01-01', date'2199-12-31'))")
    texts = dates.select(F.date_format("d", "dd/MM/yyyy").alias("text")).union(dates.where("day(d) > 12").select(F.date_format("d", "MM/dd/yyyy")))
    found = pseudonymize(texts, "key", changed="n").collect()
    assert len({r.text for r in found}) == len(found) == texts.count() and sum(r.n for r in found) >= len(found) - 2
    assert all(re.fullmatch(r"\d\d/\d\d/\d{4}", r.text) for r in found)
    assert pseudonymize(spark.createDataFrame([("13/13/2020 02/30/2020",)], "text string"), "key").first().text == "13/13/2020 02/30/2020"
