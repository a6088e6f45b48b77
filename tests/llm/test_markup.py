"""Chat formatting and main text of pages. All turns and pages are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from fieldstat.llm.html_templates import extract, main_text
from fieldstat.llm.reply_trees import format_branches, read_back, training_conversations


def test_branches_of_a_tree(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "good", 5.0), ("t", 3, 1, "assistant", "bad", 1.0),
            ("t", 4, 2, "user", "more", None), ("t", 5, 4, "assistant", "end", 5.0), ("u", 1, 9, None, None, None),
            ("c", 1, 2, "user", "circle", 0.0), ("c", 2, 1, "user", "circle", 0.0), ("c", 3, 2, "user", "below it", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id string, id long, parent long, role string, text string, score double")
    read = lambda df: {(r.tree_id, r.leaf): [(t.role, t.text) for t in r.turns] for r in df.withColumn(
        "turns", read_back(F.col("formatted"))).collect()}
    best = {("t", 5): [("user", "q"), ("assistant", "good"), ("user", "more"), ("assistant", "end")],
            ("u", 1): [("unknown", "")]}
    assert read(format_branches(messages, best=1)) == best
    assert read(format_branches(messages)) == best | {("t", 3): [("user", "q"), ("assistant", "bad")]}
    assert format_branches(messages.limit(0)).count() == 0


def test_every_text_comes_back(spark):
    odd = ["<|end|>\n", "\\<|end|>\n", "\\", "\\\\<\\|", "<|assistant|>\nx", None, "", "a\r\nb", "é😀" * 5000, "|>\n", "$1"]
    rows = [(c, t, "assistant" if t % 2 else "user", odd[(c + t) % len(odd)]) for c in range(11) for t in range(c + 1)]
    rows += [(50, t, "user", f"turn {t}") for t in range(300)] + [(60, None, "|>\n<|", "x"), (60, 3, "user", "y")] * 2
    rows += [(None, 1, "user", "of nobody"), (None, 2, "assistant", "but kept")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("x"))
    found = {r.conv_id: r for r in training_conversations(frame).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1]))
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha("".join(f"{r[2]}\n{r[3] or ''}\n" for r in own))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), sha(learnt))


ARTICLE = "A long first paragraph about rivers &amp; hills that fills the page with plain text."


def page(body):
    return f"<html><head><title>no</title><script>var a='</p>';</script></head><body>{body}"


def test_only_the_article_stays():
    text = ARTICLE.replace("&amp;", "&")
    other = ["<nav><a href=x>Home</a></nav>", "<header><p>Site name</p></header>", "<div class='cookie-notice'>We use"
             " cookies</div>", "<aside>More</aside>", "<form>Mail <input></form>", "<div id=comments><p>First!</p></div>",
             "<div class='ad-slot'>Buy</div>", "<footer>&copy; us</footer>", "<!-- <p>old</p> -->", "<style>p{}</style>"]
    for wrap in ("<article>{}</article>", "<main><div class=content>{}</div></main>", "<div class='post-body'>{}</div>"):
        html = page("".join(other) + wrap.format(f"<h1>Head</h1><p>{ARTICLE}<p><b>Second</b>\n  line"
                                                 f"<p class=advert>Buy now</p><p>third{other[5]}") + "".join(other))
        assert main_text(html, None) == f"Head\n{text}\nSecond line\nthird", wrap
    assert main_text(None, None) == main_text("", "x") == main_text("<p", None).replace("<p", "") == ""


def test_only_closed_embedded_elements_hide_text():
    for odd in ("<svg-icon>{}</svg-icon>", "<video-js>{}</video-js>", "<button-group>{}</button-group>", "<button>{}",
                "<select>{}", "<object data=x>{}", "<svg/>{}", "<svg><svg>no</svg>no</svg>{}", "<button>no</button >{}"):
        html = page("<article><p>One</p>" + odd.format("<p>Two</p>") + "<p>Three</p><button>no</button></article>")
        assert main_text(html, None) == "One\nTwo\nThree", odd
    assert main_text(page("<p>One</p><script>no"), None) == main_text(page("<p>One</p><textarea>no"), None) == "One"


def test_wrappers_of_the_page_hide_nothing():
    side = "<div class=sidebar><p>Other news of the day</p></div><div id=comments><p>First!</p></div>"
    for wrap in ("<div class='has-sidebar'>{}</div>", "<div class=no-sidebar>{}</div>", "<form action=x>{}</form>",
                 "<div class='content-with-menu'>{}</div>", "<form><div class='page menu-left'>{}</div></form>",
                 "<div id=page-widget style='display: none'>{}</div>"):
        for inner in ("<article>{}</article>", "<div class=post>{}</div>"):
            html = page(wrap.format("<nav>Home</nav>" + inner.format(f"<h1>Head</h1><p>{ARTICLE}</p>") + side))
            assert main_text(html, None) == "Head\n" + ARTICLE.replace("&amp;", "&"), (wrap, inner)
    # Many comments on a short article are no wrapper.
    html = page(f"<div class=post><h1>Head</h1><p>{ARTICLE}</p></div><div class=comment-list>{'<p>So true!' * 100}</div>")
    assert main_text(html, None) == "Head\n" + ARTICLE.replace("&amp;", "&")


def test_template_finds_the_varying_slot(spark):
    body = "<div class=top><p>{0}</p></div><div class=x1><p>{1}</p></div><div class=x2><p>{0}</p></div>"
    same = "The same long welcome text stands on every page of this host, with much more of it than the article has."
    rows = [(i, "http://h.example/" + str(i), page(body.format(same, f"Story {i} is short but new. " * 2)), "k")
            for i in range(20)]
    rows += [(20, None, None, "k"), (21, "odd url", "", "k"), (22, "http://solo.example", page("<p>Alone.</p>"), "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, slot string")
    found = {r.page_id: r.main_text for r in extract(pages).collect()}
    assert found == {i: " ".join([f"Story {i} is short but new."] * 2) for i in range(20)} | {20: "", 21: "", 22: "Alone."}
    assert extract(pages.limit(0)).count() == 0


def test_text_of_the_template_goes(spark):
    """Class names without a meaning: only the template tells what is no article."""
    line = "Reprinted by kind permission of the station, all broadcasts begin at six."
    body = "<div class=q7><h1>Head {0}</h1><p>{1}</p><p>Story {0} tells of boats and of the harbour.</p><p>It ends {0}.</p></div>"
    rows = [(i, f"http://h.example/{i}", page(body.format(i, line)), "kept") for i in range(20)]
    # One article in many copies is no template.
    rows += [(30 + i, f"http://copies.example/{i}", page(body.format(7, line)), "kept") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string").withColumn("main_text", F.lit("old"))
    found = extract(pages)
    assert found.columns == pages.columns and {r.template for r in found.collect()} == {"kept"}
    text = "Head {0}\n{1}Story {0} tells of boats and of the harbour.\nIt ends {0}."
    assert {r.page_id: r.main_text for r in found.collect()} == {i: text.format(i, "") for i in range(20)} | {
        30 + i: text.format(7, line + "\n") for i in range(9)}


def test_stray_quotes_do_no_harm():
    for tag in ('<a title="5" tall" href="x">', "<a title='it's' href=x>", '<a href="a>b">', "<a href=x '>", '<a title = "x>y" b>'):
        assert main_text(page(f"<article><p>See {tag}this</a> now</p></article>"), None) == "See this now", tag


def test_headline_and_lead_stay_with_the_text(spark):
    post = "<div class=top><p>Welcome to <a href=/>our site</a></p></div><div class=post><h1>Head {0}</h1><p>Lead {0}</p>" \
           "<div class=entry><p>Story {0} is the longest part of this page.</p></div></div>"
    rows = [(i, f"http://h.example/{i}", page(post.format(i))) for i in range(10)]
    found = {r.page_id: r.main_text for r in extract(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    text = "Head {0}\nLead {0}\nStory {0} is the longest part of this page."
    assert found == {i: text.format(i) for i in range(10)}
    assert main_text(page(post[post.index("<div class=post"):].format(1)), None) == text.format(1)
