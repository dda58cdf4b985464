"""Operators on pages, conversations and vectors."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from pregame.llm import chat, mincut, neighbours, pages, urls

#: Control strings, escaped ones and halves of them, made up to break a naive escape.
CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "<<SYS>> <</SYS>> <|im_start|>", "a\n<", "</s", "<s><s>", None, "", "é\\"]


def test_conversations_read_back(spark):
    rows = [(i // 4, i % 4, "user" if i % 2 else "assistant", t) for i, t in enumerate(CONTROL_TEXTS * 3)]
    rows += [(90, 0, None, "no role"), (90, None, "a\nb+c", "no turn"), (91, 1, "user", "same"), (91, 1, "user", "same")]
    found = {r.conv_id: r for r in chat.round_trip(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv, turns in itertools.groupby(rows, lambda r: r[0]):
        turns = sorted(turns, key=lambda r: (r[1] is None, r[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].n_turns) == (len(learned), len(turns))
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed text, an edit, a second attempt, and two messages of one turn.
    events = [
        (1, 1, 0, "message", "user", "helo"),
        (1, 2, 1, "message", "assistant", "I "),
        (1, 3, 1, "delta", None, "think"),
        (1, 4, 0, "edit", None, "hello"),
        (1, 5, 1, "regenerate", None, "Hi"),
        (1, 6, 1, "delta", None, None),
        (1, 7, 1, "delta", None, "!"),
        (1, 8, 1, "message", "tool", "done"),
        (2, 1, None, "delta", "user", "late"),
    ]
    table = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    found = sorted(map(tuple, chat.final_messages(table).drop("seq").collect()), key=str)
    assert found == [(1, 0, "user", "hello"), (1, 1, "assistant", "Hi!"), (1, 1, "tool", "done"), (2, None, "user", "late")]


def test_logs_are_folded_before_they_are_rendered(spark):
    # A made-up log and the messages it ends with.
    log = [(1, 0, 0, "message", "user", "helo"), (1, 1, 1, "message", "assistant", "I "), (1, 2, 1, "delta", None, "see"), (1, 3, 0, "edit", None, "hello")]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    final = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "I see")], "conv_id long, turn long, role string, text string")
    assert chat.round_trip(events).collect() == chat.round_trip(final).collect()


def test_messages_of_a_turn_keep_their_order(spark):
    # A made-up log whose turn has a tool's message before the assistant's.
    log = [(1, 5, 0, "message", "tool", "found"), (1, 6, 0, "message", "assistant", "Here."), (1, 7, 0, "delta", None, " Done.")]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    segments = chat.rendered(chat.final_messages(events)).select(chat.formatted(F.col("segments")).alias("t")).first().t
    assert segments == "<s>tool\nfound</s><s>assistant\nHere. Done.</s>"
    assert chat.round_trip(events.drop("seq")).first().n_turns == 3 and chat.round_trip(events.limit(0)).count() == 0


def test_minimum_cut_equals_trying_all_labellings():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(2 * n)]

        def price(labels, costs=costs, edges=edges):
            return sum(abs(c) for c, x in zip(costs, labels, strict=True) if (c > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert price(mincut.labels(costs, edges)) <= min(map(price, itertools.product((False, True), repeat=n))) + 0.05


def test_page_text(spark):
    page = (
        "<html><title>T</title><body><header><p>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><header><h1>The  title</h1></header><p>Fish &amp; chips&nbsp;are <b>very</b>\n good.<script>var a='</p>';</script><p>Short."
        "<form><p>Your mail</form></article><div id=comments><p>First!</div><footer>&copy; me</footer>"
    )
    judge = pages.Classifier({})
    assert pages.main_text(page, judge) == "The title\nFish & chips are very good.\nShort."
    plain = "<div><p>" + "A long sentence of plain text, with a comma and an end. " * 5 + "</p><p>Then.</p></div><div><ul>" + "<li><a href=x>Link</a>" * 9
    assert pages.main_text(plain, judge).endswith("an end.\nThen.")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, page), (3, page), (4, "<p <a 'x\" <<"), (None, "text")], "page_id long, html string")
    found = rows.select("page_id", pages.extracted(pages.train(rows), F.col("html")).alias("t")).collect()
    assert [r.t == "" for r in found][:2] == [True, True] and found[2].t == found[3].t != ""


def test_custom_and_self_closed_elements_hide_nothing():
    judge = pages.Classifier({})
    for before in ("<svg-icon></svg-icon>", "<button-group></button-group>", "<svg width='1' />", "<svg/>"):
        assert pages.main_text(f"{before}<article>Text</article>", judge) == "Text", before
    assert pages.main_text("<article>Text<svg a='/'><text>Drawn</text></svg></article>", judge) == "Text"


def test_words_around_an_article_do_not_hide_it():
    # Made-up pages.
    judge, story = pages.Classifier({}), "<article><h1>Title</h1><p>Text.</p></article>"
    for page in (
        f"<div class='content-sidebar-wrap'><main>{story}</main><div class=sidebar><p>Other</div></div>",
        f"<div class='has-banner'><div id=share-frame>{story}</div></div><footer>Us</footer>",
        f"<form id=form1><nav>Menu</nav>{story}</form>",
        f"<main class='with-sidebar'>{story}</main>",
        f"{story}<div class=related><article><p>See.</p></article></div><div id=comments><article class=comment>{'A long comment. ' * 9}</article></div>",
        f"<nav><div class=sidebar><article>{'A menu of stories. ' * 9}</article></div></nav>{story}",
    ):
        assert pages.main_text(page, judge) == "Title\nText.", page
    prose = "A long sentence of plain text, with a comma and an end. " * 5
    assert pages.main_text(f"<div class='sidebar-frame'><div><p>{prose}</p></div></div>", judge) == prose.strip()


def test_url_rules_and_templates(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/ads/"), urls.Rule("allow", "a.org", "/ads/ok")]
    rows = [(i, f"http://w.a.org/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)]
    rows += [(900, "HTTPS://W.A.ORG/ads/ok1?x#y"), (901, "http://b.com/ads/7"), (902, "http://b.com/news/7"), (903, None), (904, "nothing"), (905, "x://notorg"), (905, "x://notorg")]
    found = {r.page_id: r for r in urls.judged(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (found[1].rule, found[1].verdict, found[1].template) == ("a.org/ads/", "block", "/ads/*")
    assert (found[900].host, found[900].path, found[900].rule) == ("w.a.org", "/ads/ok1", "a.org/ads/ok")
    assert [found[i].verdict for i in (901, 902)] == ["block", "allow"] and found[901].rule is None
    assert [(found[i].host, found[i].path) for i in (903, 904, 905)] == [("", ""), ("", ""), ("notorg", "")]


def test_paths_are_told_apart_at_any_depth(spark):
    deep = "/a/b/c/d/e/f"
    rows = [(i, f"http://h.org{deep}/{'bad' if i % 2 else 'good'}/x{'y' * (i % 40)}") for i in range(120)] + [(500, "http://h.org" + "/z" * 5000), (501, "http://other.org/")]
    table = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'clash' AS host", "'clash' AS template")
    found = {r.page_id: r for r in urls.judged(table, [urls.Rule("block", "h.org", deep + "/bad/")]).collect()}
    assert {i: found[i].verdict for i, _ in rows} == {i: "block" if i % 2 and i < 500 else "allow" for i, _ in rows}
    assert found[0].template.startswith(deep + "/good") and found[500].template == "/z/**"
    assert urls.judged(table.limit(0), urls.POLICY).count() == 0


def test_rules_equal_a_plain_reading(spark):
    rng = random.Random(11)
    rules = [urls.Rule(rng.choice(["allow", "block"]), host, path) for host in ("org", "a.org", "b.a.org", "com") for path in ("/", "/p", "/p/q", "/q/")]
    made = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(['a.org', 'B.a.ORG', 'xa.org', 'com', 'c.com', 'net', ''])}{''.join(rng.choices(['/p', '/q', '/', 'x', '?', '#'], k=4))}" for _ in range(400)]
    found = urls.judged(spark.createDataFrame(list(enumerate(made)), "page_id long, url string"), rules).collect()
    for r in found:
        rest = made[r.page_id].split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [x for x in rules if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: (len(x.host + x.path), len(x.host)), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.host + best.path) and (not best or r.verdict == best.verdict)
    assert len(found) == len(made)


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 16)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 6)).round(1)
    vectors[50:150] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 6), (940, [float("nan")] * 6), (960, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (980, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=100).orderBy("query_id", "rank").collect()
    assert len(found) == 20 * 5 and {r.query_id for r in found} == set(range(0, 400, 20))
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(400), -scores.round(9))).tolist() if i != query][:5]
        got = [r for r in found if r.query_id == query]
        assert np.allclose([r.score for r in got], scores[best]) and query not in {r.vec_id for r in got}
        if query == 60:
            assert [r.vec_id for r in got] == [50, 51, 52, 53, 54] or scores[best[0]] > scores[50]
    again = neighbours.nearest(table.union(table).withColumn("score", F.lit("clash")), table.union(table).where("vec_id % 20 = 0"), k=5, shard_rows=100)
    assert again.orderBy("query_id", "rank").collect() == found and neighbours.nearest(table.limit(0), table).count() == 0
    loose = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, relax=1.5).collect()
    exact = {(r.query_id, r.vec_id) for r in found}
    assert len(exact & {(r.query_id, r.vec_id) for r in loose}) >= 0.9 * len(exact)
