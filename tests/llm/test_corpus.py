"""Corpus operators against plain versions of themselves, on rows made up for the tests."""

import hashlib
import json
import os
import random
import re
from base64 import b64encode, urlsafe_b64encode
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barlytics.llm import decontamination, queries
from barlytics.llm.bpe import decode, default_path, encode
from barlytics.llm.chat import format_conversations, formatted_text, loss_text, read_turns
from barlytics.llm.decontamination import drop_leaked, find_items
from barlytics.llm.html_text import visible_text
from barlytics.llm.near_duplicates import near_duplicate_groups
from barlytics.llm.quality import is_good, score_quality
from barlytics.llm.recurring_lines import drop_recurring_lines
from barlytics.llm.repeated_passages import remove_repeated
from barlytics.llm.secret_scan import findings
from barlytics.llm.sharding import jump_hash, number_rows

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part".split()
# Texts that are easy to get wrong.
ODD = [None, "", " \n\t ", "one", "A b c", "é日本  x", "x" * 3000, "a a a a a a a a"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) * (r.random() < 0.3) for _ in range(n))


def docs(spark, texts):
    rows = [(k, t, "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def test_quality_counts_and_votes(spark):
    clean = [prose(k, 120).capitalize() + ", and so on." for k in range(60)]
    clean = [". ".join(re.findall(r"(?:\S+ ?){1,9}", t)) for t in clean]
    noisy = [" ".join(w + "#$%" for w in prose(k, 120).split()) for k in range(100, 106)]
    texts = clean + noisy + ODD + ["same line here\nsame line here\n\n" + prose(7, 60)]
    rows = sorted(score_quality(docs(spark, texts)).withColumn("good", is_good(F.col("quality"))).collect())
    assert [r["good"] for r in rows] == [True] * 60 + [False] * (6 + len(ODD)) + [True]
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["quality"]["n_words"], r["quality"]["word_chars"], r["quality"]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
    assert rows[-1]["quality"]["n_dup_lines"] == 1 and rows[-1]["kept"] == "mine"


def test_tokens_equal_the_library(spark):
    library = Tokenizer.from_file(default_path())
    r = random.Random(3)
    texts = [*ODD, "<|endoftext|>it's <|endoftext|> I'LL  \n\n x", *("".join(r.choice("abst'l  \n1é<|") for _ in range(50)) for _ in range(300))]
    rows = sorted(docs(spark, texts).withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids"))).collect())
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["back"] for r in rows] == [t or "" for t in texts]


def test_shards_move_only_into_a_new_one_and_slots_have_no_gaps(spark):
    keys = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))
    rows = number_rows(keys.select("key", jump_hash(F.col("key"), 16).alias("a"), jump_hash(F.col("key"), 17).alias("b")), "a", ["key"]).collect()
    assert all(r["a"] == r["b"] or r["b"] == 16 for r in rows)
    for shard, size in Counter(r["a"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["a"] == shard) == list(range(size))


def test_conversations_read_back_as_they_were(spark):
    turns = [(1, 2, "assistant", "yes <|end|> \\"), (1, 1, "user", "<|start|>assistant<|text|>"), (1, 3, "assistant", None), (2, None, None, ""), (1, 4, "user", "<\\|x <\\\\|")]
    made = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in made.select("conv_id", loss_text(F.col("segments")).alias("loss"), read_turns(formatted_text(F.col("segments"))).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [(t[2], t[3] or "") for t in sorted(turns[:3] + turns[4:], key=lambda t: t[1])]
    assert rows[1]["loss"] == "yes <|end|> \\" and [tuple(t) for t in rows[2]["turns"]] == [("", "")]


def jaccard_groups(texts, width):
    """Smallest document reachable over pairs with a similarity of 0.8 or more, all pairs compared."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()) for w in words]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    r, texts = random.Random(5), []
    for family in range(4):
        base = prose(family, 150).split()
        for _ in range(14):
            copy = list(base)
            for _ in range(r.randrange(8)):
                copy[r.randrange(len(copy))] = r.choice(WORDS)
            texts.append(" ".join(copy))
    texts += ODD + texts[:5] + ["A b c", "a B c"]
    rows = sorted(near_duplicate_groups(docs(spark, texts), width=4).collect())
    assert [r["component_id"] for r in rows] == jaccard_groups(texts, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_recurring_lines_go_but_copies_stay_whole(spark):
    texts = [f"Page {k} of this fine web site\n{prose(k, 20)}\n{prose(k + 500, 20)}" for k in range(40)]
    copies = [f"{prose(900, 9)}\n{prose(901, 9)}"] * 40
    rows = sorted(drop_recurring_lines(docs(spark, texts + copies + ODD), dropped="n").collect())
    assert [r["text"] for r in rows] == [t.split("\n", 1)[1] for t in texts] + copies + ODD
    assert [r["n"] for r in rows] == [1] * 40 + [0] * (40 + len(ODD)) and rows[0]["kept"] == "mine"


def test_lines_that_only_begin_alike_stay(spark):
    texts = [f"It is one of the most {prose(k, 4)}\n{prose(k + 500, 20)}\n{prose(k + 900, 20)}" for k in range(40)]
    assert [r["text"] for r in sorted(drop_recurring_lines(docs(spark, texts)).collect())] == texts


def test_short_documents_lose_recurring_lines_and_edited_copies_keep_theirs(spark):
    frame = "Welcome to this fine web site\n{}\nAll rights reserved by us"
    own = [prose(k, 40) for k in range(40)]
    lines = [prose(700 + k, 12) for k in range(8)]
    edited = ["\n".join([*lines[: k % 8], prose(800 + k, 12), *lines[k % 8 + 1 :]]) for k in range(40)]
    texts = [frame.format(t) for t in own] + [frame.format("Short but own text")] + edited
    assert [r["text"] for r in sorted(drop_recurring_lines(docs(spark, texts)).collect())] == own + ["Short but own text"] + edited


def test_a_few_texts_and_short_lines_are_enough(spark):
    own = [f"{prose(k, 30)}\n}}\n12" for k in range(4)]
    texts = [f"Menu\n{t}\nReleased under the MIT License." for t in own]
    assert [r["text"] for r in sorted(drop_recurring_lines(docs(spark, texts)).collect())] == own


MENU = "Home\nNews\nOur products\nPrices\nJobs\nAbout us\nContact\nSite map\n{}\nAll rights reserved by the owner of this fine web site"


def test_thin_pages_lose_their_menu_and_named_fields_their_line(spark):
    own = [prose(k, 12) for k in range(60)]
    pages = [MENU.format(t) for t in own]
    names = ["".join(chr(97 + k // 26**i % 26) for i in range(3)).title() for k in range(60)]
    posts = [f"Posted by {name} in the public forum\n{prose(100 + k, 30)}" for k, name in enumerate(names)]
    assert [r["text"] for r in sorted(drop_recurring_lines(docs(spark, pages + posts)).collect())] == own + [t.split("\n")[1] for t in posts]


def dropped_lines(texts):
    """What ``drop_recurring_lines`` leaves, worked out line by line."""

    def parse(line):
        tokens = re.sub(r"(?<![^ \n])[^ \n0-9]*[0-9][^ \n]*", "<*>", line).strip(" \t\r").split(" ")
        n = len(tokens)
        if not any(c.isalpha() for t in tokens for c in t):
            return n, {}
        found = {tuple(tokens): n}
        for k in range(1, 4 if n >= 4 and "<*>" not in tokens else 0):
            a, b = -(-k * n // 4), -(-(k + 1) * n // 4)
            found[(k, *tokens[:a], *[None] * (b - a), *tokens[b:])] = n - -(-n // 4) - 1
        return n, found

    parsed = {t: [parse(line) for line in t.split("\n")] for t in texts}
    different = {tuple(tuple(found) for _, found in lines): t for t, lines in parsed.items()}.values()
    counts = Counter(x for t in different for x in {x for _, found in parsed[t] for x in found})
    own = []
    for t in different:
        common = sum(len(line) for line, (n, found) in zip(t.split("\n"), parsed[t]) if n >= 8 and any(counts[x] > 1 for x in found))
        own += [t] if common <= 0.5 * len(t) else []
    counts = Counter(x for t in own for x in {x: e for _, found in parsed[t] for x, e in found.items()}.items())
    gone = {x for (x, evidence), count in counts.items() if count >= max(3, len(different) / 50.0 ** min(evidence, 15))}
    return ["\n".join(line for line, (_, found) in zip(t.split("\n"), parsed[t]) if not gone & set(found)) for t in texts]


def test_recurring_lines_equal_a_plain_search(spark):
    r, texts = random.Random(8), []
    lines = [prose(2000 + k, r.randrange(1, 14)) for k in range(60)]
    for k in range(250):
        picked = [" ".join(r.choice(WORDS) if r.random() < 0.08 else w for w in line.split(" ")) for line in r.choices(lines, k=r.randrange(5))]
        made = picked + [prose(3000 + 9 * k + i, r.randrange(1, 30)) for i in range(r.randrange(5))]
        r.shuffle(made)
        texts.append("\n".join(made))
    assert [r["text"] for r in sorted(drop_recurring_lines(docs(spark, texts)).collect())] == dropped_lines(texts)


def test_line_dedup_with_shared_keys_and_clashing_names(spark):
    texts = [f"Page {k} of this fine web site\n{prose(k, 20)}" for k in range(6)] + [None, ""]
    rows = spark.createDataFrame([(1, t, "a", "b", k) for k, t in enumerate(texts)], "doc_id long, text string, _id string, going string, line long")
    out = sorted(drop_recurring_lines(rows).collect(), key=lambda r: r["line"])
    assert out[0].asDict().keys() == dict(rows.dtypes).keys() and out[0]["going"] == "b"
    assert [r["text"] for r in out] == [t and t.split("\n")[1] for t in texts[:6]] + [None, ""]


def shingle_counts(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]


def items_in_windows(text, items):
    """Ids of the items that some window of the text is similar to, trying every window."""
    held = set()
    for number, item in items:
        n_words = len((item or "").split())
        width = min(5, n_words)
        if number is None or not n_words:
            continue
        wanted, shingles = Counter(shingle_counts(item, width)), shingle_counts(text, width)
        windows = (Counter(shingles[k : k + wanted.total()]) for k in range(len(shingles)))
        if any((w & wanted).total() >= 0.8 * (w | wanted).total() for w in windows):
            held.add(number)
    return held


@pytest.mark.parametrize("block_bytes", [16_000_000, 700])
def test_leaked_items_equal_a_search_of_every_window(spark, monkeypatch, block_bytes):
    # Small blocks make the search take several passes.
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(k, prose(1000 + k, 80)) for k in range(6)]
    edited = items[0][1].split()
    edited[30] = "changed"
    items += [(9, None), (10, "One  two"), (11, "yes"), (12, " "), (13, "a b c d"), (None, prose(1, 40))]
    texts = [
        f"{prose(1, 30)} {items[2][1].upper()} {prose(2, 300)}",
        items[3][1],
        prose(1, 400),
        f"{prose(3, 50)} {' '.join(edited)} {items[4][1]}",
        f"{prose(4, 9)} one\ntwo {prose(5, 9)} YES yes",
        " ".join(items[5][1].split()[:40]),
        *ODD,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(docs(spark, texts), benchmark).collect()
    want = [items_in_windows(text, items) for text in texts]
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, i) for k, held in enumerate(want) for i in sorted(held)]
    assert want[:6] == [{2}, {3}, set(), {0, 4}, {10, 11}, set()]
    places = {(r["doc_id"], r["item_id"]): r["first_word"] for r in found}
    assert (places[0, 2], places[3, 4], places[4, 10], places[4, 11]) == (30, 130, 9, 20)
    kept = drop_leaked(docs(spark, texts), benchmark).collect()
    assert sorted(r["doc_id"] for r in kept) == [k for k, held in enumerate(want) if not held & set(range(6))]
    assert find_items(docs(spark, texts), benchmark.limit(0)).count() == 0 and drop_leaked(docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_repeated_passages_equal_all_substrings(spark):
    passage, other = prose(1, 15), prose(2, 12)
    texts = [prose(3, 40) + passage, passage + "é" + prose(4, 30), "x" + other, prose(5, 9) + passage[5:60] + other, passage, *ODD, "x" * 120, passage, "one", "ab" * 400, "z" + "ab" * 90]
    rows = sorted(remove_repeated(docs(spark, texts)).collect())
    seen = set()
    for r, text in zip(rows, texts):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(own) if s in seen for k in range(50)}
        seen.update(own)
        assert r["kept"] == bytes(b for i, b in enumerate(data) if i not in gone) and r["n_removed"] == len(gone)


def test_texts_that_share_an_id_are_judged_apart(spark):
    passage = prose(1, 15)
    texts = [(1, passage + prose(2, 9)), (1, "y " + passage), (2, passage), (2, None), (None, passage), (3, prose(4, 20)), (3, prose(4, 20))]
    rows = remove_repeated(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in rows)
    whole = {(i or 0, len(t or "")) for i, t in texts}
    assert len(rows) == len(texts) and {(i, n) for i, n, _ in left} == whole
    assert [gone > 0 for i, _, gone in left if i == 1].count(True) == 1
    assert [gone for i, n, gone in left if i == 2] == [0, len(passage)] and all(gone == 0 for i, _, gone in left if i in (0, 3))


def test_secrets_need_the_right_structure():
    # Made-up credentials: a signed token with a header, and a DER sequence of two numbers.
    header = urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    key = (b"\x30\x24\x02\x10" + b"\x01" * 16 + b"\x02\x10" + b"\x02" * 16).hex().upper()
    text = f"Token = '0123456789ABC' {header}.e30.abc {key} AKIA{'Q' * 16} password=short {'ab' * 9}"
    assert [(kind, text[a:b][:5]) for kind, a, b in findings(text)] == [("assign", "Token"), ("jwt", header[:5]), ("hex", key[:5]), ("der", key[:5]), ("access", "AKIAQ"), ("hex", "ababa")]
    assert not findings("x" * 60 + ".e30.x " + "Zm9v" * 20)


def test_keys_end_where_their_length_says():
    # Made-up keys: DER sequences of two numbers, 48 and 96 bytes long, so that their base64 has no padding.
    short = b64encode(b"\x30\x2e\x02\x16" + b"\x01" * 22 + b"\x02\x14" + b"\x02" * 20).decode()
    long = b64encode(b"\x30\x5e\x02\x2e" + b"\x01" * 46 + b"\x02\x2c" + b"\x02" * 44).decode()
    lines = [long[:64], long[64:]]
    for key in (short, "\n".join(lines), "\r\n".join(lines), "\\n".join(lines), "\\r\\n".join(lines)):
        for before, after in (("", ""), ("key:\n", "\nThis is text"), ("-----BEGIN KEY-----\\n", "\\n-----END KEY-----"), ("f" * 40 + "G\n", "\nword\n")):
            assert [text[a:b] for text in [before + key + after] for kind, a, b in findings(text) if kind == "der"] == [key]
    assert [f[0] for f in findings(f"{short}\n{short}\nend")] == ["der", "der"]


def test_openssh_keys_end_with_their_fields():
    # Made-up keys: fields after their lengths, filled with one letter.
    field = lambda data: len(data).to_bytes(4, "big") + data
    public = field(b"ssh-ed25519") + field(b"k" * 32)
    private = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(public) + field(b"p" * 900)
    keys = [b64encode(k).decode() for k in (public, field(b"ssh-rsa") + field(b"\1\0\1") + field(b"n" * 257), private)]
    for text in ("\n".join(keys[:1] * 2), "\n".join(f"{name} {key}" for name, key in zip(("ssh-ed25519", "ssh-rsa"), keys)), "\n".join([*keys, "This is text", keys[0]])):
        found = [text[a:b] for kind, a, b in findings(text) if kind == "openssh"]
        assert found == [key for key in re.findall(r"[A-Za-z0-9+/]{60,}={0,2}", text)]
    wrapped = "\n".join(re.findall(".{1,70}", keys[2]))
    assert [wrapped[a:b] for kind, a, b in findings(wrapped + "\nend") if kind == "openssh"] == [wrapped]
    assert not [f for f in findings(b64encode(private[:-1]).decode()) if f[0] == "openssh"]


def test_plain_secrets_equal_their_patterns(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    patterns = [("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12), ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.secret_spans(spark, tables).collect():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, least) in enumerate(patterns) for m in re.finditer(pattern, texts[r["doc_id"]] or "") if len(m[1]) >= least]
        assert r["base_sha256"] == hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()


def test_folded_parts_are_hidden_and_wide_cells_keep_the_columns():
    page = "<dialog>no<p>no</dialog>a<dialog open>b</dialog><details>no<summary>c</summary>no<p>no</p></details><details open><summary>d</summary>e</details>f"
    assert visible_text(page).split() == ["a", "b", "c", "d", "e", "f"]
    table = "<table><tr><td colspan=2>both<td>x<tr><td>a<td>bb<td>y<tr><td>{}<td>q<td>z</table>".format("w" * 50)
    assert visible_text(table) == "both   x\na  bb  y\n" + "w" * 50 + "\n   q   z"


def test_page_text_keeps_the_layout():
    page = "<title>no</title><p>One <b>two</b>\n three<p>Four<br>five<ul><li>a<li>b</ul><table><tr><th>Name<th>Qty<tr><td>Fig &amp; pear<td>12</table><p hidden>no</p><script>'<p>'</script>"
    assert visible_text(page) == "One two three\n\nFour\nfive\n\n- a\n- b\n\nName        Qty\nFig & pear  12"
    assert visible_text("") == "" and visible_text("<div>" * 5000 + "x") == "x"


def test_stray_quotes_in_tags_hide_no_text():
    assert visible_text("""<p><a href="x"">one</a> <img alt=Don't>two <b title = '>' c='">'>three</b> <i a=b"c>four</i> "five" """) == 'one two three four "five"'


def test_head_ends_where_the_page_begins():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><noscript><p>no</noscript>\n"
    assert visible_text(head + "<p>Hello") == visible_text(head + "Hello") == visible_text(head + "</head><body>Hello") == "Hello"


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.document_shards, queries.passages_seen_before, queries.quality_rules, queries.token_round_trip, queries.texts_without_boilerplate, queries.secret_spans])
def test_every_document_gets_one_row(spark, data_root, query):
    tables = os.path.join(data_root, "sf0.001")
    ids = [r[0] for r in query(spark, tables).select("doc_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect())


def test_pipeline_on_tables_with_and_without_rows(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, tables).count() < documents.count()
    documents.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert remove_repeated(documents.limit(0)).count() == near_duplicate_groups(documents.limit(0)).count() == 0


def test_digest_of_ids(spark):
    ids = spark.createDataFrame([([1, 22],)], "ids array<int>").select(F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)).first()[0]
    assert ids == hashlib.sha256(b"1,22").hexdigest()
