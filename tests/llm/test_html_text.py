import random

from pyspark.sql import functions as F

from courier.llm import html_text

WEIGHTS = {"p": -0.01, "h1": -0.01, "b": -0.01, "li": -1.5, "ul": -2.0, "a": -1.5}

# A made-up page with everything that isn't article text.
PAGE = """<!DOCTYPE html><html><head><title>Head</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div id="sidebar"><p>Side words here</p></div>
<article><h1>A &amp; B</h1><p class="lead">First   <b>bold</b>&nbsp;line<br>next.<p>Second &lt;one&gt;
<div class='ad banner'>Buy <p>now</div><form><p>Mail <input name=a></form><!-- <p>hidden</p> -->
<aside>Aside</aside><p>Third.</p><section class="comments"><p>Reader says no</p></section></article>
<footer>&copy; words in the footer that are many more than usual</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE, WEIGHTS) == "A & B\nFirst bold line next.\nSecond <one>\nThird."


def test_page_without_marked_article():
    page = ("<div><a>Home</a><a>News</a></div><div><p>One two three four five six.</p><p>Seven eight nine ten.</p></div>"
            "<ul><li><a>Next</a></li><li><a>More</a></li></ul>")
    assert html_text.main_text(page, WEIGHTS) == "One two three four five six.\nSeven eight nine ten."


def test_story_beside_teasers_marked_as_articles():
    story = "\n".join(f"Part {i} of the story has these nine words." for i in range(8))
    cards = "".join(f"<article><h3><a>Teaser {i}</a></h3><p>Read more of this.</p></article>" for i in range(4))
    told = "".join(f"<p>{line}</p>" for line in story.split("\n"))
    for page in (f"<div>{told}</div><div>{cards}</div>", f"<div>{cards}</div><div>{told}</div>"):
        assert html_text.main_text(page, WEIGHTS) == story


def test_names_do_not_drop_what_holds_the_article():
    text = "<p>One two three four five six.</p><p>Seven eight nine ten.</p>"
    lines = "One two three four five six.\nSeven eight nine ten."
    for page in (f'<div class="content has-sidebar"><article>{text}</article></div>',
                 f'<div class="content has-sidebar">{text}</div><div class="ad">Buy now</div>',
                 f'<main class="search-results">{text}</main>'):
        assert html_text.main_text(page, WEIGHTS) == lines, page
    page = f'<article><header class="entry-header"><h1>The title</h1></header>{text}<div class="ad">Buy now</div></article>'
    assert html_text.main_text(page, WEIGHTS) == f"The title\n{lines}"


def test_reader_comments_marked_as_articles():
    story = "<p>One two three four five six.</p><p>Seven eight nine ten.</p>"
    lines = "One two three four five six.\nSeven eight nine ten."
    # Made-up comments, together longer than the story.
    said = "".join(f'<li class="comment even"><article id="div-comment-{i}" class="comment-body"><p>I read this and say number {i} '
                   "is right.</p></article></li>" for i in range(5))
    for comments in (f'<section class="comments"><ol>{said}</ol></section>', f"<div><ol>{said}</ol></div>"):
        for page in (f"<article>{story}</article>{comments}", f"<article>{story}{comments}</article>",
                     f"<main><article class='post comments-open'>{story}</article>{comments}</main>", f"<div>{story}</div>{comments}"):
            assert html_text.main_text(page, WEIGHTS) == lines, page


def test_scan_equals_trying_every_stretch():
    draw = random.Random(5)
    parts = ["<p>", "</p>", "<li>", "</li>", "<article>", "</article>", "<div class='ad'>", "</div>", "<nav>", "</nav>", "<b>", "</b>",
             "<div>", "</div>", *("word " * n for n in (1, 3, 9, 30))]
    for _ in range(2000):
        page = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 25)))
        weights = {tag: -draw.random() * 2 for tag in ("p", "li", "article", "div", "nav", "b")}
        blocks = html_text.read_blocks(page)
        best, texts = 0.0, {""}
        for start in range(len(blocks)):
            score = 0.0
            for stop in range(start, len(blocks)):
                text, tags, worth, inside = blocks[stop]
                if stop > start:
                    score += sum(weights[tag] for tag, other in tags if not other)
                    score -= html_text.ARTICLE_EDGE * (inside != blocks[stop - 1][3])
                score += len(text.split()) * worth
                if score > best - 1e-9:
                    texts = texts if abs(score - best) < 1e-9 else set()
                    best = max(best, score)
                    texts.add("\n".join(t for t, _, w, _ in blocks[start:stop + 1] if t and w > 0))
        assert html_text.main_text(page, weights) in texts, page


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<p", "<p>a < b & c", "<script>x", "<article></article>", "<b>&#233;&eacute;&amp",
             "<div class=\"x>open quote", "<p>" + "w " * 100_000, "<" * 50_000]
    rows = spark.createDataFrame([(p,) for p in pages], "text string")
    found = [r[0] for r in rows.select(html_text.extract_text(F.col("text"), WEIGHTS)).collect()]
    assert found[:8] == ["", "", "plain words", "", "a < b & c", "", "", "éé&"]
    assert len(found[9].split()) == 100_000


def test_weights_come_from_marked_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    weights = html_text.learn_tag_weights(pages)
    assert weights["p"] > weights["li"]
    assert all(-2 <= w < 0 for w in weights.values())
    assert html_text.learn_tag_weights(pages.limit(0)) == {}
    texts = pages.select("html", html_text.extract_text(F.col("html"), weights).alias("text")).collect()
    for row in texts:
        inside = row["html"].split("<article>")[1].split("</article>")[0]
        words = " ".join(html_text.html.unescape(html_text.re.sub("<[^>]*>", " ", inside)).split())
        assert " ".join(row["text"].split()) == words
