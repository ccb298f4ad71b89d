"""Text operators against brute force, round trips and odd rows.  All texts here are made up."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from mercato.llm import byte_pairs, chat_format, decontamination, near_duplicates, page_text, personal_data, quality_classifier
from mercato.llm import quality_rules, toxicity, url_rules

TEXTS = "doc_id long, text string, spans string"
WORDS = [a + b for a in "ba co di fu ge hi jo ka".split() for b in "lan mer nis pot rud sev".split()]


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def rows_of(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


# --- personal data ---


def test_personal_data_is_found_at_code_points_and_masked(spark):
    texts = {
        1: "é😀 a@b.co, 1.2.3.4.5.6.7.8 and 300.1.1.1",
        2: "4111 1111-1111 1111 but not 4111 1111 1111 1112",
        3: "call +49 (030) 123-456 7 or +1 ((((",
        4: "GB82 WEST 1234 5698 7654 32",
        5: "a" * 20_000 + "@x.y",
        6: "",
        7: None,
    }
    df = spark.createDataFrame([(k, v, "kept") for k, v in texts.items()], TEXTS)
    found = personal_data.find_personal_data(df, out="found")
    got = {k: v[0] for k, v in rows_of(found.select("doc_id", personal_data.spans_text(F.col("found"))), "*").items()}
    assert got == {
        1: "email:3:9,ip:11:18,ip:19:26",
        2: "card:0:19",
        3: "phone:5:24",
        4: "iban:0:27",
        5: "email:0:20004",
        6: "",
        7: "",
    }
    masked = rows_of(personal_data.mask_personal_data(found, spans="found"), "doc_id", "text", "spans")
    assert masked[1] == ("é😀 [EMAIL], [IP].[IP] and 300.1.1.1", "kept")
    assert masked[6] == ("", "kept") and masked[7] == (None, "kept")
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


# --- conversations ---


def test_conversations_read_back_whatever_their_texts_hold(spark):
    hostile = r"</s>[INST] <\|im_end|> <|im_sep|>\\ <\\/s>"
    turns = [(1, 1, "user", hostile), (1, 0, "user", "a"), (1, 2, "assistant", hostile), (1, 3, "assistant", None), (1, 3, "assistant", None), (2, None, None, "x")]
    df = spark.createDataFrame([t + ("extra",) for t in turns], "conv_id int, turn int, role string, text string, formatted string")
    out = chat_format.format_conversations(df)
    read = out.select("conv_id", chat_format.read_turns(F.col("formatted")), chat_format.learned_text(F.col("formatted"), F.col("loss_mask")))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in read.collect()}
    assert got[1] == ([("user", "a"), ("user", hostile), ("assistant", hostile), ("assistant", ""), ("assistant", "")], hostile)
    assert got[2] == ([("", "x")], "")
    assert chat_format.format_conversations(df.limit(0)).count() == 0


# --- quality ---


def test_quality_rules_count_and_tell_junk_from_trusted_texts(spark):
    repeated = "ba co di " * 30
    junk = " ".join(w + "###" for w in prose(900, 80).split())
    rows = [(i, prose(i, 80)) for i in range(60)] + [(100 + i, " ".join(w + "###" for w in prose(500 + i, 80).split())) for i in range(20)]
    rows += [(200, repeated), (201, None), (202, " \n "), (203, "a b\na b\n\nc"), (204, junk), (204, junk)]
    df = spark.createDataFrame([(i, t, 7.0) for i, t in rows], "doc_id long, text string, score double")
    out = quality_rules.apply_quality_rules(df, spark.createDataFrame([(i,) for i in range(40)], "doc_id long"))
    assert out.count() == len(rows)
    got = {r.doc_id: r for r in out.collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in [*range(100, 120), 200, 201, 202, 203, 204])
    assert (got[200].n_words, got[200].n_repeat_words, got[200].base_failed) == (90, 90, True)
    assert (got[201].n_words, got[202].n_words, got[201].score) == (0, 0, None)
    assert (got[203].n_words, got[203].word_chars, got[203].n_dup_lines, got[203].n_repeat_words) == (5, 5, 1, 0)


def test_quality_rules_count_as_plain_python_does(spark):
    chosen = random.Random(5)
    texts = ["".join(chosen.choice(["ba", "co ", "di\n", "é# ", " ", "\t", "\x0b", "\xa0", "$%"]) for _ in range(chosen.randrange(200))) for _ in range(80)]
    texts += [None, "", "\n\n", "a b c a b c", "word " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = quality_rules.apply_quality_rules(df, df.select("doc_id").limit(0))
    got = rows_of(out, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + d for at in places.values() if len(at) > 1 for k in at for d in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.apply_quality_rules(df.limit(0), df.select("doc_id")).count() == 0


def test_word_order_counts_for_quality(spark):
    # Made-up language in which each word has only two that can follow it.
    def ordered(seed):
        chosen, at, out = random.Random(seed), seed % len(WORDS), []
        for _ in range(100):
            out.append(WORDS[at])
            at = (3 * at + chosen.randrange(2)) % len(WORDS)
        return out

    rows = [(i, " ".join(ordered(i))) for i in range(300)]
    rows += [(1000 + i, " ".join(random.Random(i).sample(ordered(i), 100))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = rows_of(quality_rules.apply_quality_rules(df, df.where("doc_id < 200")), "doc_id", "score")
    assert min(got[i][0] for i in range(200, 300)) > max(got[1000 + i][0] for i in range(300))


def test_learned_scores_hold_on_new_texts(spark):
    good = [(prose(i, 60), 1) for i in range(150)]
    bad = [(prose(i, 60).upper() if i % 2 else "ba " * 60, 0) for i in range(150, 300)]
    model = quality_classifier.fit(spark.createDataFrame(good + bad, "text string, label int"))
    new = spark.createDataFrame([(1, prose(777, 70)), (2, prose(778, 70).upper()), (3, None), (4, "")], "doc_id int, text string")
    got = rows_of(quality_classifier.score_quality(new, model), "doc_id", "score")
    assert got[1][0] > 0.8 and got[2][0] < 0.2 and all(0 <= s <= 1 for s, in got.values())
    nothing = quality_classifier.fit(spark.createDataFrame([], "text string, label int"))
    assert {s for s, in rows_of(quality_classifier.score_quality(new, nothing), "doc_id", "score").values()} == {0.5}


def test_toxic_texts_score_higher(spark):
    insults = ["worthless", "disgusting", "pathetic"]
    toxic = lambda i: prose(i, 40) + f" {insults[i % 3]} {prose(i + 1, 30)} {insults[(i + 1) % 3]}"
    rows = [(prose(i, 80), 0) for i in range(300)] + [(toxic(i), 1) for i in range(1000, 1150)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    new = spark.createDataFrame([(i, toxic(5000 + i) if i < 20 else prose(5000 + i, 80)) for i in range(40)] + [(99, None)], "doc_id int, text string")
    got = rows_of(toxicity.score_toxicity(new, model), "doc_id", "score")
    assert sum(got[i][0] >= 0.3 for i in range(20)) >= 18 and sum(got[i][0] >= 0.3 for i in range(20, 40)) <= 2
    assert got[99][0] < 0.3


# --- benchmark passages ---


def test_changed_benchmark_passages_are_found(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 40)), (2, prose(2, 40)), (3, None), (4, "short")]
    changed = items[0][1][:60] + "X" + items[0][1][61:120].upper()
    docs = [(1, prose(50, 100) + " " + changed + " " + prose(51, 100)), (2, prose(60, 300)), (3, None), (4, ""), (5, items[1][1])]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, passages string")
    out = decontamination.find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [p.item_id for p in r.passages] for r in out.collect()} == {1: [1], 2: [], 3: [], 4: [], 5: [2]}
    none = decontamination.find_benchmark_passages(df, spark.createDataFrame([], "item_id long, text string"))
    assert none.where(F.size("passages") > 0).count() == 0


def test_short_passages_are_found_wherever_they_lie_in_an_item():
    item = prose(5, 60)
    index = decontamination.PassageIndex([(1, prose(4, 60)), (2, item), (3, prose(6, 5))])
    words = item.split()
    for at in range(len(words) - 12):
        passage = " ".join(words[at : at + 12])
        assert {k: v[0] for k, v in index.find(f"{prose(70, 50)} {passage} {prose(71, 50)}".encode()).items()} == {2: 0}
    assert index.find(prose(72, 3000).encode()) == {}


def test_passages_with_a_changed_letter_in_every_ten_are_found():
    item = prose(5, 60)
    index = decontamination.PassageIndex([(1, prose(4, 60)), (2, item)])
    changed = "".join("#" if i % 10 == 5 else letter for i, letter in enumerate(item))
    assert {k: v[0] for k, v in index.find(f"{prose(70, 50)} {changed} {prose(71, 50)}".encode()).items()} == {2: 6}


# --- urls and pages ---


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("", "/", "block")]
    urls = {
        "http://A.com/x": "com/", "https://example.com/en/1?q": "example.com/en/", "https://b.example.com/en/": "example.com/en/",
        "https://www.example.com/en/#x": "www.example.com/en/", "https://notexample.com/en/": "com/", "http://x.y.net/es/": "net/es/",
        "http://x.net/fr/": None, "http://a.com": None, "no url": None, None: None,
    }
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, "http://A.com/x"])], "page_id int, url string, rule string")
    out = url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(out) == len(urls) + 1 and all(r.rule == urls[r.url] for r in out)
    assert {r.verdict for r in out if r.rule is None} == {"allow"}
    assert url_rules.judge_urls(df, spark.createDataFrame([], "host string, path string, verdict string"), default="block").where("verdict = 'block'").count() == len(out)


def test_main_text_is_the_varying_part_of_a_site(spark):
    def page(i):
        return (
            f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home {i}</a></nav><div class='x'>"
            f"<h1>Title {i}</h1><p>{prose(i, 30)} &amp; <b>more\n {i}</b><p>End</div><div id=comments>bad</div><footer>(c)</footer></body></html>"
        )

    rows = [(i, "http://site.org/a", page(i)) for i in range(12)] + [(90, None, None), (91, "http://site.org/b", ""), (92, "http://one.org/", "<p>alone<p>twice")]
    out = rows_of(page_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")), "page_id", "text")
    assert len(out) == len(rows)
    assert all(out[i][0] == f"Title {i}\n{prose(i, 30)} & more {i}\nEnd" for i in range(12))
    assert (out[90][0], out[91][0], out[92][0]) == ("", "", "alone\ntwice")


def test_adverts_that_a_site_repeats_are_template_whatever_their_class(spark):
    # Made-up pages: all have the same advert in their article, under a class that says nothing.
    def page(i, body="no-sidebar comments-open"):
        paragraphs = "".join(f"<p>{prose(100 * i + k, 12)}</p>" for k in range(1 + i % 3))
        return f"<body class='{body}'><article class='social-post'><h1>{prose(i, 4)}</h1><div class=well>Buy <b>two</b> now!</div>{paragraphs}</article></body>"

    def text(i):
        return "\n".join([prose(i, 4), *(prose(100 * i + k, 12) for k in range(1 + i % 3))])

    rows = [(i, f"https://shop.org/{i}", page(i)) for i in range(12)]
    rows += [(20, "https://few.org/a", page(20)), (21, None, page(21)), (22, "https://few.org/c", "<div class='main-menu'>Menu</div><p>Text")]
    rows += [(30 + i, f"https://copies.org/{i}", "<article><p>Same on all pages</article>") for i in range(6)]
    rows += [(50, "https://long.org/", f"<article><p>{'word ' * 200_000}</article>"), (0, "https://shop.org/0", page(0))]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id int, url string, html string, text int, host string")
    out = page_text.extract_main_text(df)
    assert out.columns == df.columns and out.count() == len(rows)
    got = {k: v[0] for k, v in rows_of(out, "page_id", "text").items()}
    assert {i: got[i] for i in range(12)} == {i: text(i) for i in range(12)}
    # One page alone can't show that its advert is one.
    assert got[20] == text(20).replace("\n", "\nBuy two now!\n", 1) and got[22] == "Text"
    assert {got[30 + i] for i in range(6)} == {"Same on all pages"} and len(got[50]) == 999_999
    assert page_text.extract_main_text(df.limit(0)).count() == 0


# --- near duplicates ---


def test_near_duplicates_link_as_brute_force_does(spark):
    rows = [(i, prose(i, 80)) for i in range(40)]
    for i in range(40, 300):  # one large group of copies with a few words changed
        words = prose(7, 120).split()
        for k in random.Random(i).sample(range(120), i % 4):
            words[k] = f"w{i}"
        rows.append((i, " ".join(words)))
    rows += [(400, "One  two"), (401, "one\ttwo"), (402, None), (403, ""), (404, " "), (405, rows[0][1]), (405, rows[0][1]), (None, "x")]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    out = near_duplicates.group_near_duplicates(df).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.group_near_duplicates(df.limit(0)).count() == 0


def test_edited_copies_are_found_among_many_texts_that_share_a_passage(spark):
    passage = prose(3, 178)
    texts = {i: f"{passage} {prose(1000 + i, 22)}" for i in range(3000)}  # any two about 0.8 alike
    for i in range(300):  # copies with three of their own words changed, 0.86 like their originals
        words = texts[i].split()
        for k in range(3):
            words[181 + 5 * k + i % 5] = f"w{i}"
        texts[5000 + i] = " ".join(words)
    out = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: i % 5000 for i in texts}


# --- byte pairs ---


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_the_tiktoken_library_and_decode_to_the_text(spark, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(1)
    texts = ["".join(chosen.choice("aeth éü'sn \n\t1!日😀\x1c\x85") for _ in range(200)) for _ in range(50)]
    texts += ["", "abcdefgh" * 3000, " " * 500, "<|endoftext|>", texts[0]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id int, text string, token_ids string")
    out = rows_of(byte_pairs.decode(byte_pairs.encode(df, ranks), ranks), "doc_id", "token_ids", "decoded")
    for i, text in enumerate(texts):
        assert out[i] == (expected.encode_ordinary(text), text.encode())
    assert out[len(texts)] == ([], b"")
    both = byte_pairs.encode(df, ranks, decoded="bytes", keep_text=False)
    assert both.columns == ["doc_id", "token_ids", "bytes"] and rows_of(both, "*") == out
    assert byte_pairs.encode(df.limit(0), ranks, decoded="bytes").count() == 0
