"""What the markup of a page says about its blocks; all pages are made up for the tests."""

from alpenglow.llm import page_text


def main_blocks(page):
    return [text for text, place in page_text.page_blocks(page) if place == page_text.MAIN]


def test_articles_inside_named_wrappers_are_content():
    assert main_blocks(
        "<div class='content with-sidebar'><article><p>story</p><div style='overflow:hidden'>more"
        "</div><p hidden>secret</p></article><div id=comments><article>reply</article></div></div>"
    ) == ["story", "more"]
    assert main_blocks("<article>story</article><div class=related><article>teaser</article></div>") \
        == ["story"]


def test_notices_repeated_inside_articles_go_but_copied_articles_stay():
    notice = "<p>Get our letter every single week</p>"
    stories = [" ".join(f"word{i}x{j}" for j in range(20)) for i in range(4)]
    pages = [f"<article><p>{s}</p>{notice}</article>" for s in stories]
    assert page_text.main_texts([page_text.page_blocks(p) for p in pages]) == stories
    copies = [f"<nav>{i}</nav><article><p>{stories[0]}</p><p>seen {i}</p></article>" for i in range(4)]
    assert page_text.main_texts([page_text.page_blocks(p) for p in copies]) \
        == [f"{stories[0]}\nseen {i}" for i in range(4)]


def test_a_notice_on_few_pages_of_a_large_host_goes(spark):
    notice = "<p>Get our letter every single week</p>"
    stories = [" ".join(f"word{i}x{j}" for j in range(12)) for i in range(900)]
    rows = [(i, f"http://news.example/{i}", f"<article><p>{s}</p>{notice if i % 300 == 0 else ''}</article>")
            for i, s in enumerate(stories)]
    rows.append((900, "http://other.example/", f"<article><p>{stories[0]}</p>{notice}</article>"))
    rows += [(901, None, None), (901, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert texts == {**dict(enumerate(stories)), 900: f"{stories[0]}\nGet our letter every single week", 901: ""}
