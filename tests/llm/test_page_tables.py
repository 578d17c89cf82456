"""Main text of pages in a table; the pages are made up for these tests."""

import pytest

from lessonlake.llm import page_text

TEXT = "Some words of the article, which goes on for a while. " * 4
BODY = f"<h1>Title</h1><p>{TEXT}</p><p>{TEXT}</p>"
WHOLE = "\n\n".join(["Title", TEXT.strip(), TEXT.strip()])


@pytest.mark.parametrize("page, expected", [
    (f"<html><head><title>T</title><meta charset='utf-8'><style>p {{}}</style><body><main>{BODY}</main>", WHOLE),
    (f"<head><title>T</title><article>{BODY}</article>", WHOLE),
    (f"<head><title>T</title><link rel='x'><div>{BODY}</div>", WHOLE),
    (f"<main>{BODY}<article class='comment'><p>First!</p></article><article class='comment'><p>{TEXT}</p></article></main>", WHOLE),
    (f"<article>{BODY}</article><article class='comment'><p>First!</p></article>", WHOLE),
    (f"<main><article class='promo'>{BODY}</article></main>", WHOLE),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be<svg><text>i</text></svg> given.</p></article>",
     "Let x=2 be given.")])
def test_pages(page, expected):
    assert page_text.main_text(page) == expected


def test_table_of_pages(spark):
    rows = [(1, "http://a.example/", f"<main>{BODY}</main>"), (2, None, None), (3, "", ""), (None, "x", "<p>"), (1, "http://a.example/", f"<main>{BODY}</main>")]
    pages = spark.createDataFrame([(*row, 5, "y") for row in rows], "page_id long, url string, html string, n_chars int, text string")
    expected = [(i, url, WHOLE if html and "main" in html else "", len(WHOLE) if html and "main" in html else 0) for i, url, html in rows]
    assert sorted(map(tuple, page_text.extract_text(pages).collect()), key=repr) == sorted(expected, key=repr)
    assert page_text.extract_text(pages.limit(0)).count() == 0
