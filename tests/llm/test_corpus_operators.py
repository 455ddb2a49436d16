"""Corpus operators on small tables, against brute force, exact references or held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from docfold.llm import (decontaminate, html_text, language_model, line_rules, mixing, quality_model, quotations,
                         simhash, substrings, token_counts)
from docfold.llm import components as linked
from docfold.llm.components import components

DOCS = "doc_id bigint, text string, source string, fingerprint string"
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "é ü 漢字", "word " * 30_000]


def documents(spark, texts, sources=None):
    """Documents with a column whose name clashes with an operator's result."""
    rows = [(i, t, sources[i] if sources else "a", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n, vocabulary=400):
    dice = random.Random(seed)
    words = ["w" + "".join("abcdefghij"[int(c)] for c in str(dice.randrange(vocabulary))) for _ in range(n)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words))


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_fingerprints_and_groups_match_brute_force(spark):
    base = prose(1, 300).split()
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), *(" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 300, 25))]
    got = by_id(simhash.near_duplicates(documents(spark, texts)))

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_index_finds_every_pair_within_two_bits(spark):
    dice = random.Random(3)
    prints = {dice.getrandbits(64) for _ in range(40)}
    prints |= {p ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) for p in list(prints) for _ in range(4)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint"))
    want = {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {frozenset(r) for r in links.collect()} == want


def test_components_of_a_chain_a_star_and_no_links(spark):
    chain = [(k, k + 1) for k in range(10, 40)] + [(99, k) for k in range(50, 60)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert got == {k: 10 for k in range(11, 41)} | {k: 50 for k in (*range(51, 60), 99)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_mix_comes_near_every_target(spark):
    dice = random.Random(5)
    sources = [dice.choice(["a", "b", "b", "b", "é", None]) for _ in range(400)]
    texts = ["x " * dice.randrange(1, 60) for _ in sources]
    texts[:2] = [None, ""]
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    sizes = Counter()
    for s, t in zip(sources, texts):
        sizes[s] += len((t or "").split())
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    low, high = 0.0, 1e9
    for _ in range(200):  # the level at which capped shares fill the budget
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * n, level * weight[s]) for s, n in sizes.items()) < 1.5 * sum(sizes.values()) else (low, level)
    taken = Counter()
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(min(2 * sizes[r["source"]], low * weight[r["source"]]))
        taken[r["source"]] += r["taken"]
    assert len(rows) == len(texts) and all(abs(taken[r["source"]] - r["target"]) <= 5 for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(7)).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_repeated_passage_stays_only_where_it_is_first(spark):
    passage = prose(7, 63)
    texts = [*ODD_TEXTS[:6], f"Own start. {passage} Own end.", f"Other start here and {passage} Other end.", prose(8, 80), passage]
    docs = documents(spark, texts)
    got = by_id(substrings.drop_repeats(docs))
    assert [got[i]["text"] for i in (*range(7), 8)] == [*texts[:7], texts[8]]
    left = got[7]["text"]
    assert left.startswith("Other start here and w") and left.endswith("Other end.") and len(left.split()) < 22
    assert got[9]["text"] == "" and got[9]["fingerprint"] == "own"


def test_repeated_passage_goes_to_its_last_short_sentence(spark):
    copied = [prose(40, 30).replace(".", "") + ".", prose(41, 10).replace(".", "") + ".", "The end."]
    texts = [" ".join(copied), " ".join(copied), f"Own start. {' '.join(copied)} Own end."]
    got = by_id(substrings.drop_repeats(documents(spark, texts)))
    assert [got[i]["text"] for i in range(3)] == [texts[0], "", "Own start. Own end."]


def test_sentences_cover_the_text():
    text = "One two. Three?  Four\n\nfive 六。七 e.g. this"
    parts = substrings.sentences(text)
    assert "".join(text[a:b] for a, b, _ in parts) == text and len(parts) == 6


def plain_discounts(counts):
    n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return {0: 0, 1: .5, 2: .5, 3: .5}
    y = n1 / (n1 + 2 * n2)
    free = {1: 1 - 2 * y * n2 / n1, 2: 2 - 3 * y * n3 / n2, 3: 3 - 4 * y * n4 / n3}
    return {0: 0} | {k: min(max(d, .1), k - .1) for k, d in free.items()}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_matches_plain_kneser_ney(spark, order):
    texts = [*ODD_TEXTS[:6], *(prose(k, 120, 12) for k in range(30))]
    trained = language_model.train(documents(spark, texts[:30]), order=order)
    got = by_id(language_model.score(documents(spark, texts), trained))
    split = lambda t: ["<s>"] * (order - 1) + [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]
    runs = lambda t: [tuple(split(t)[k:k + order]) for k in range(len(split(t)) - order + 1)]
    # Counts of full runs, and for shorter ones the number of different words before them.
    counts = {order: Counter(r for t in texts[:30] for r in runs(t))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(r[1:] for r in counts[k + 1])
    off = {k: plain_discounts(c) for k, c in counts.items()}
    follow = defaultdict(list)
    for c in counts.values():
        for r, n in c.items():
            follow[r[:-1], len(r)].append(n)
    def p(r):
        k, n = len(r), counts[len(r)][r]
        after = follow.get((r[:-1], k))
        lower = p(r[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        return (n - off[k][min(n, 3)] + sum(off[k][min(m, 3)] for m in after) * lower) / sum(after) if after else lower
    words = Counter(r[-1] for t in texts[:30] for r in runs(t))
    total = sum(words.values())
    for i, t in enumerate(texts):
        tokens = split(t)[order - 1:]
        assert got[i]["n_tokens"] == len(tokens) and got[i]["n_known"] == sum(w in words for w in tokens)
        assert got[i]["score"] == pytest.approx(sum(np.log10(p(r)) for r in runs(t)))
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((words[w] + .1) / (total + .1 * (len(words) + 1))) for w in tokens))
    assert sum(p((*["<s>"] * (order - 1), w)) for w in [*words, "never seen"]) == pytest.approx(1)


def test_model_scores_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (None, None)], "doc_id bigint, text string")
    got = language_model.score(docs, language_model.train(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 1), (0, 4), (1, 4)]


def test_article_without_what_surrounds_it():
    page = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header><a href=/>Site</a></header>
      <div class="cookie-notice">We use cookies to learn how this site is used, please accept all of them now.</div>
      <div class="with-sidebar"><h1>Tea &amp; time</h1><div><p>A first   paragraph with <a href=x>a link</a> and enough words.
      <p>A second one,<br>also long enough to be told from a menu.<ul><li>one<li>two</ul></div>
      <aside>Popular posts that are quite long as well, to mislead.</aside></div>
      <div id="comments"><p>I think that this comment is longer than the article itself, and says far less than it does.</p></div>
      <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Tea & time\n\nA first paragraph with a link and enough words.\n\n"
        "A second one, also long enough to be told from a menu.\n\none\n\ntwo")
    assert html_text.main_text("") == "" and html_text.main_text("a &lt; b") == "a < b"
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep" and html_text.main_text('<p class="x>open <b>text') == "open text"


@pytest.mark.parametrize("wrapper", ["div class=has-sidebar", "form", 'div class="post comments-open"', "section", "article", "main"])
@pytest.mark.parametrize("title", ["<h1>Bridges</h1>", "<h2 id=related-work>Bridges</h2>"])
def test_names_do_not_cost_an_article_its_text(wrapper, title):
    """Pages without an article element, or with names in it that sound like side matter."""
    parts = ["The first bridge was made of wood, and it stood for a hundred years before the flood took it away.",
             "An ad-hoc repair was tried.", "The discussion went on for years, with x + 1 votes against the plan, and many in favour of it.",
             "In the end a bridge of stone was built, which can still be crossed on foot by anyone today."]
    page = f"""<body><div id=nav><a href=1>Home</a> <a href=2>News</a></div><div class="cookie-notice">We use cookies.</div>
      <{wrapper}>{title}<p>{parts[0]}</p><p class="ad-hoc">{parts[1]}</p><section id="discussion"><p>The discussion went on for years,
      with <math><mi>x</mi> + <mn>1</mn></math> votes against the plan, and many in favour of it.</p></section><p>{parts[3]}</p></{wrapper.split()[0]}>
      <div class="ad-box">Buy a boat now!</div><ul class="comment-list"><li>I like this bridge a lot.</ul><footer>Imprint</footer></body>"""
    assert html_text.main_text(page) == "\n\n".join(["Bridges", *parts])


def test_replies_find_what_they_quote(spark):
    mails = [(1, 0, "user", "How do I boil an egg? I have no pot."), (1, 1, "assistant", "> How do I boil\n> an egg?\n\nIn a kettle."),
             (1, 2, "user", "A new matter altogether."),
             (1, 3, "user", "You wrote:\n> > How do I boil an egg?\n> In a kettle.\nThat is odd."), (2, 0, None, None), (None, None, "user", "> x"),
             (3, 0, "user", "Try this:\n>>> print(1)"), (3, 1, "user", "My answer is no, and here is the reason:\n> Try this:\nIt fails.")]
    rows = quotations.conversations(spark.createDataFrame(mails, "conv_id bigint, turn bigint, role string, text string")).collect()
    got = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["reply_to"], r["text"]) for r in rows}
    assert got == {(1, 0): (0, 0, None, mails[0][3]), (1, 1): (0, 1, 0, "In a kettle."), (1, 2): (2, 0, None, mails[2][3]),
                   (1, 3): (0, 2, 1, "That is odd."), (2, 0): (0, 0, None, ""), (None, None): (None, 0, None, "> x"),
                   (3, 0): (0, 0, None, "Try this:\n>>> print(1)"), (3, 1): (0, 1, 0, "My answer is no, and here is the reason:\nIt fails.")}


def test_token_counts_match_the_exact_tokenizer(spark):
    from tokenizers.models import Unigram

    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    worst = min(score for _, score in vocabulary)
    exact = Unigram([("<unk>", 0.0), *vocabulary, *((f"<0x{b:02X}>", worst) for b in range(256))], 0, True)
    texts = [*ODD_TEXTS[:6], "  two  spaces\n\nand lines", "aaaaaaaaaaaaa ́😀", prose(2, 200), "ungetrennteswort" * 40]
    got = by_id(token_counts.count_tokens(documents(spark, texts), vocabulary))
    assert [got[i]["n_tokens"] for i in range(len(texts))] == [
        len(exact.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for t in texts]


def test_base_rules_match_brute_force_and_lines_are_counted_by_text(spark):
    notice = "All rights reserved by the owners of this site 2024"
    own = [f"{prose(k, 30)}\n{notice}" for k in range(14)]
    texts = [*ODD_TEXTS, "a b c d e f\n" * 3, "p q r s t u v w x y a p q r s t u $#\n\np", *own, *([own[0]] * 20), f"{notice}\n{notice.upper()}"]
    got = by_id(line_rules.judge(documents(spark, texts)))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = defaultdict(list)
        for k in range(len(words) - 4):
            at[tuple(words[k:k + 5])].append(k)
        covered = {k + j for starts in at.values() if len(starts) > 1 for k in starts for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    first = texts.index(own[0])
    assert all(got[i]["kept"] and got[i]["boilerplate_words"] == 10 for i in range(first, len(texts) - 1))
    assert not got[len(texts) - 1]["kept"]
    cleaned = by_id(line_rules.clean(documents(spark, texts)))
    assert cleaned[first]["text"] == own[0].split("\n")[0]


def test_classifier_tells_held_out_rows_apart(spark):
    texts = [prose(k, 80) if k % 2 else " ".join(f"{w}!!" for w in prose(k, 80).upper().split()) for k in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(1, None)], "doc_id bigint, quality int")
    scores = by_id(quality_model.score(docs, quality_model.train(docs, labels)))
    assert len(scores) == len(texts) and all(0 <= r["score"] <= 1 for r in scores.values())
    assert all((scores[k]["score"] >= 0.5) == k % 2 for k in range(300, 400))
    assert quality_model.train(docs, labels.limit(0)).max() == 0


def test_changed_questions_are_found_and_inconsistent_ones_are_not(spark):
    item = "A train leaves the station with Maria aboard and travels 120 km in 3 hours before Maria gets off at the next stop"
    changed = item.replace("Maria", "Ahmed").replace("120 km", "75 miles").replace("3", "5")
    mixed = item.replace("Maria aboard", "Ahmed aboard")
    texts = [*ODD_TEXTS, f"Start {item} end", f"It says {changed}.", mixed, prose(6, 200)]
    bench = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id bigint, text string")
    for limit in (10, 0):  # with the filter, and joined without it
        got = by_id(decontaminate.leaks(documents(spark, texts), bench, filter_limit=limit * 100))
        assert {k: (r["item_id"], r["n_changed"]) for k, r in got.items()} == {7: (5, 0), 8: (5, 4)}
    kept = decontaminate.drop_leaked(documents(spark, texts), bench)
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {7, 8}


def test_numbers_of_a_changed_question_may_fall_together_or_differ(spark):
    items = ["The shop around the corner sold 3 pens and 5 cups to every visitor who came in during the morning",
             "A farmer with a red barn counted 3 goats and 3 hens beside the fence on the way to the market"]
    texts = [items[0].replace("3", "4").replace("5", "4"), items[1].replace("3 goats", "4 goats").replace("3 hens", "7 hens")]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = by_id(decontaminate.leaks(documents(spark, texts), bench))
    assert {k: (r["item_id"], r["n_changed"]) for k, r in got.items()} == {0: (0, 2), 1: (1, 2)}


def test_repeated_rows_do_not_multiply_and_rows_without_id_stay(spark):
    item = prose(60, 40)
    texts = [(1, prose(50, 60)), (1, prose(50, 60)), (None, prose(51, 60)), (None, prose(52, 60)), (3, prose(53, 60)), (None, item)]
    docs = spark.createDataFrame([(i, t, "a", "own") for i, t in texts], DOCS)
    bench = spark.createDataFrame([(5, item)], "item_id bigint, text string")
    held = lambda frame: Counter((r["doc_id"], r["text"]) for r in frame.collect())
    assert held(line_rules.clean(docs)) == held(docs)
    assert len(line_rules.judge(docs).collect()) == len(texts)
    assert held(simhash.drop_near_duplicates(docs)) == Counter(set(texts))
    assert sum(held(substrings.drop_repeats(docs)).values()) == len(texts)
    assert held(decontaminate.drop_leaked(docs, bench)) == Counter(texts[:-1])
    taken = mixing.mix(docs).collect()
    assert len(taken) == len(texts) and all(r["copies"] <= 2 for r in taken) and sum(r["copies"] for r in taken) in (8, 9, 10)
    mixed = held(mixing.mixed_documents(docs))
    assert sum(mixed.values()) == sum(r["copies"] for r in taken) and set(mixed) == set(texts)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    trained = language_model.train(none)
    for frame in (simhash.near_duplicates(none), substrings.drop_repeats(none), line_rules.judge(none),
                  language_model.score(none, trained), simhash.drop_near_duplicates(none), mixing.mixed_documents(none)):
        assert frame.count() == 0


def test_held_out_rows_follow_the_checksum(spark):
    ids = spark.range(50)
    for rule, base, rest in ((language_model.held_out, 10, 0), (quality_model.held_out, 3, 1)):
        assert [r[0] for r in ids.where(rule(ids["id"])).collect()] == [i for i in range(50) if zlib.crc32(str(i).encode()) % base == rest]


def plain_boilerplate(texts, hosts, limit=10, percent=1, short=5):
    """Lines that too many documents of a host share, where near copies count as one."""
    normal = lambda line: re.sub(r"\d+", "0", re.sub(r"[\x20\x09-\x0D]+", " ", line.lower())).strip(" ")
    lines = [[(normal(x), len(x.split())) for x in (t or "").split("\n") if x.split()] for t in texts]
    held = Counter((h, line) for h, some in zip(hosts, lines) for line in {x for x, _ in some})
    allowed = {h: max(limit, n * percent / 100) for h, n in Counter(hosts).items()}
    count = Counter()
    for h, some in zip(hosts, lines):
        often = [(held[h, x], w) for x, w in some if held[h, x] > allowed[h] and w >= short]
        total = sum(w for _, w in some)
        reached, typical = total - sum(w for _, w in often), 1
        for n, w in sorted(often):
            if 2 * reached < total:
                reached, typical = reached + w, n
        for line in {x for x, w in some if w >= short and held[h, x] > allowed[h]}:
            count[h, line] += 1 / typical
    frequent = {key for key, n in count.items() if n > allowed[key[0]] + 1e-6}
    return ["\n".join(x for x in (t or "").split("\n") if (h, normal(x)) not in frequent) for t, h in zip(texts, hosts)]


def test_near_copies_and_headings_stay_and_notices_go(spark):
    notice = "Reprinted with the kind permission of the publisher, number 7"
    lines = [prose(100 + k, 12) for k in range(14)]
    copies = ["\n".join([*lines[:k], lines[k].replace("w", "v", 1), *lines[k + 1:]]) for k in range(12)]
    different = [f"Introduction\n{prose(200 + k, 20)}\n{notice}{k}\n{prose(300 + k, 20)}\nThank you for reading." for k in range(12)]
    texts, hosts = copies + different + [notice, None, ""], ["a"] * 12 + ["b"] * 12 + ["b", "b", None]
    cleaned = by_id(line_rules.clean(documents(spark, texts, hosts)))
    assert sorted(cleaned) == list(range(24))
    want = plain_boilerplate(texts, hosts)
    assert [cleaned[k]["text"] for k in range(24)] == want[:24]
    assert want[:12] == copies and all(notice not in t and t.startswith("Intro") and t.endswith("reading.") for t in want[12:24])
    # In a large host the limit is a share of its documents.
    assert by_id(line_rules.clean(documents(spark, texts, hosts), max_percent=60))[13]["text"] == want[13]
    assert by_id(line_rules.clean(documents(spark, texts, hosts), max_percent=95))[13]["text"] == texts[13]


def test_rows_that_share_an_id_are_cut_by_themselves(spark):
    passage, own = prose(400, 63), prose(401, 63)
    rows = [(1, passage), (1, own), (1, f"{own} {passage}"), (None, passage), (None, prose(402, 30))]
    docs = spark.createDataFrame([(i, t, "a", "own") for i, t in rows], DOCS).withColumnRenamed("fingerprint", "spans")
    got = Counter((r["doc_id"], r["text"]) for r in substrings.drop_repeats(docs.coalesce(1)).collect())
    assert got[None, ""] == 1 and got[None, rows[4][1]] == 1 and sum(got.values()) == 5
    assert sum(len(t.split()) for _, t in got.elements()) == 156  # each passage is left once


def test_long_text_with_many_repeats_is_cut_in_one_pass(spark):
    some = [prose(500 + k, 27).replace(".", "") + "." for k in range(40)]
    text = " ".join(f"{some[k % 40]} {prose(1000 + k, 26)}." for k in range(4000))
    got = by_id(substrings.drop_repeats(documents(spark, [" ".join(some), text])))
    assert not any(s in got[1]["text"] for s in some) and len(got[1]["text"].split()) == 4000 * 26


def test_leaks_of_numbers_short_items_and_longer_names(spark):
    items = ["Sort 12 7 30 5 81 44 9 63 and 2 18 77 21 then add 5 6 7 8 and 90 13 to it",
             "What is the capital of Peru?",
             "A girl from the village told Ann that the old bridge near the mill would be closed until spring because of the flood",
             "Yes.", "The gardener of the old palace had promised that he would be ready in time and planted many rows of white roses "
             "behind the long wall before the first of the guests arrived there for the feast"]
    texts = [f"We ask: {items[0]} now.", f"A quiz. {items[1]} Lima.", items[2].replace("Ann", "Mary Ann"), "Yes. It is so.",
             items[4].replace("white roses", "very fine white roses"), items[0].replace("12 7", "1 2").replace("81", "3"), prose(9, 300),
             "What is the capital of France?"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for limit in (1000, 0):
        got = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(documents(spark, texts), bench, filter_limit=limit).collect()}
        assert {(0, 0), (1, 1), (2, 2), (4, 4)} <= got <= {(0, 0), (1, 1), (2, 2), (4, 4), (5, 0)}
    assert decontaminate.leaks(documents(spark, texts).limit(0), bench).count() == 0
    assert decontaminate.leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_near_duplicates_gather_no_postings(spark):
    """Groups are found where the driver may receive little: postings stay on the executors."""
    nodes = spark.range(3000).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    near = nodes.unionByName(nodes.selectExpr("node + 3000 AS node", "fingerprint ^ 5 AS fingerprint"))
    links = simhash.fingerprint_links(near)
    assert {tuple(sorted(r)) for r in links.collect()} == {(k, k + 3000) for k in range(3000)}
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_broadcast_no_table_that_grows(spark, monkeypatch):
    """Neither the documents nor the links between them are gathered on Spark's driver."""
    texts = spark.range(60).selectExpr("id AS doc_id", "concat('one two three four ', id % 20) AS text")
    plan = simhash.near_duplicates(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    monkeypatch.setattr(linked, "BROADCAST_LINKS", 0)
    links = spark.range(1, 9).selectExpr("id AS a", "id - id % 4 AS b")
    assert {tuple(r) for r in components(links).collect()} == {(1, 0), (2, 0), (3, 0), (5, 4), (6, 4), (7, 4)}
    step = linked._toward_smallest(links, True, merge=True)
    assert "BroadcastExchange" not in step._jdf.queryExecution().executedPlan().toString()
