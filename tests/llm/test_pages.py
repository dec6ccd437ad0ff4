"""Web archives and page texts, on small pages made up for the tests."""

import base64
import gzip
import hashlib
import io

from tierline.llm import page_text, warc


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "x"), (2, None, "x"), (3, "u", None), (None, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1"), (7, "u", "x"), (7, "u", "x"), (8, "u", "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    out = str(tmp_path / "w")
    records = warc.write_crawl(pages, out)
    offsets = warc.normalise(warc.revisits(records), out)
    found = warc.read_records(offsets, out).collect()
    assert len({(r.file, r.position) for r in offsets.collect()}) == len(rows)
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in found) == sorted((p or 0, len((h or "").encode()), digest(h)) for p, _, h in rows)
    assert sorted((r.page_id or 0, r.refers_to) for r in found if r.record_type == "revisit") == [(0, 3), (1, 7), (2, 7), (7, 7)]
    assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == {h or "" for _, _, h in rows}
    headers = []
    for place in offsets.collect():
        with open(f"{out}/{place.file}", "rb") as file:
            file.seek(place.position)
            headers.append(warc.read_record(io.BytesIO(gzip.decompress(file.read(place.bytes))))[0])
    stored = {h["WARC-Record-ID"]: h for h in headers}
    assert len(stored) == len(rows)
    for revisit in (h for h in headers if h["WARC-Type"] == "revisit"):
        response = stored[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response" and response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
    assert warc.revisits(records, min_bytes=1).selectExpr("sum(size(revisits))").first()[0] == 3


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    out = str(tmp_path / "w")
    assert warc.read_records(warc.normalise(warc.revisits(warc.write_crawl(none, out)), out), out).count() == 0
    assert page_text.extract(none, page_text.site_templates(none)).count() == 0


def text(html):
    return page_text.Page(html).main_text(set())


def test_blocks_and_references():
    assert text("<title>t</title><body><p>a\n <b>b</b>c &amp; &lt;d&gt;<p>e<br>f<script>if (a<b) '</p>'</script><!-- > --> g</body>") == "a bc & <d>\ne\nf g"
    assert text("") == "" and text("plain &copy; text") == "plain © text" and text("<p>cut <a hre") == "cut"
    assert text("<div>" * 5000 + "deep") == "deep"


def test_parts_outside_the_article_go():
    page = """<body><header>top</header><nav><ul><li>menu</ul></nav><div class="cookie-notice">ok?</div><article><header><h1>Title</h1></header><p>Body.</p>
    <div class='ad'>buy</div><form>mail</form></article><aside>side</aside><section id="comments"><p>first!</p></section><div role=contentinfo>(c)</div><footer>f</footer>"""
    assert text(page) == "Title\nBody."


def test_recurring_subtrees_go_but_copied_paragraphs_stay(spark):
    page = "<body><div><p>Site {}</p><p>Call us.</p></div><article><p>Text {}.</p><p>{}</p></article></body>"
    rows = [(k, "http://Site.example/x", page.format(k, k, "Shared words." if k % 3 == 0 else "Own.")) for k in range(30)]
    rows += [(90, None, None), (91, "http://other.example", "<div><p>Call us.</p></div>"), (91, "http://other.example", "<div><p>Call us.</p></div>")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, template string")
    found = page_text.extract(pages, page_text.site_templates(pages)).collect()
    assert len(found) == 33
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "Site 3\nText 3.\nShared words." and texts[4] == "Site 4\nText 4.\nOwn."
    assert texts[90] == "" and texts[91] == "Call us."


def test_copies_of_one_article_keep_their_text(spark):
    marked = "<body><div>Call us.</div><div><article><p>Copied.</p><p>Whole.</p></article></div></body>"
    plain = "<body><div><p>Copied.</p><p>Whole.</p></div><aside>{}</aside></body>"
    rows = [(k, "http://marked.example/", marked) for k in range(30)] + [(100 + k, "http://plain.example/", plain.format(k)) for k in range(30)]
    rows += [(200 + k, "http://site.example/", f"<body><div>Call us.</div><p>Text {k}.</p></body>") for k in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages, page_text.site_templates(pages)).collect()}
    assert found == {k: f"Text {k - 200}." if k >= 200 else "Copied.\nWhole." for k, _, _ in rows}


def test_a_head_ends_where_the_body_begins():
    assert text("<html><head><title>t</title><meta charset=utf-8><body><p>Body.</p>") == "Body."
    assert text("<head><title>t</title><p>Body.</p>") == text("<head><title>t</title>\n Body.") == "Body."
    assert text("<head><template><p>no</p></template><style>p {}</style></head><p>Body.") == "Body."


def test_elements_that_hold_the_article_stay():
    assert text("<div class='content no-sidebar'><p>Body.</p><div class='left sidebar-1'>side</div></div>") == "Body."
    assert text("<div class=has-sidebar><p>Body.</p></div><div id='site-footer'>f</div>") == "Body."
    assert text("<form><div class='content-sidebar-wrap'><main><p>Body.</p></main><div class=sidebar>side</div></div></form>") == "Body."
    assert text("<div class='sidebar-layout'><article><p>Long body.</p></article></div><p>End") == "Long body.\nEnd"
    assert text("<p>The text of the page.</p><div class=related><article>Other</article></div>") == "The text of the page."


def test_names_of_attributes_and_parts_of_an_article_are_not_mistaken():
    assert text("<article data-title='The hidden valley'><p>Body.</p></article>") == "Body."
    assert text("<article class='post category-social tag-search'><p>Body.</p></article>") == "Body."
    assert text("<article><section id='search-algorithms'>Sorting.</section><div class='alert-levels'>Red.</div><h2 id=related>More</h2></article>") == "Sorting.\nRed.\nMore"
    assert text("<div class='post tag-search'><p>Body.</p></div>") == "Body."
    assert text("<article><pre>x = 1 <span class=comment># one</span></pre><div class=comment-list>First!</div><p hidden>no</p><p style='display: none'>no</p></article>") == "x = 1 # one"
    assert text("<article><p>Body.</p></article><article class='comment by-user'>A comment longer than the body.</article>") == "Body."


def test_template_counts_match_a_plain_count(spark):
    """Each host's template against a count of its pages for every part."""
    parts = {"a": 30, "b": 10, "c": 9, "d": 12}  # on how many pages of the host each stands
    rows = [(k, f"http://{name}.example/{k}", "<body>" + "".join(f"<div>Part {p}.</div>" for p, n in parts.items() if k < n) + f"<div>Text {k} of {name}.</div></body>") for name in "xy" for k in range(40 if name == "x" else 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.url, r.text) for r in page_text.extract(pages, page_text.site_templates(pages)).collect()}
    expected = set()
    for k, url, html in rows:
        blocks = [x.split("</div>")[0] for x in html.split("<div>")[1:]]
        on = lambda block: sum(u.split("/")[2] == url.split("/")[2] and f"<div>{block}</div>" in h for _, u, h in rows)
        expected.add((url, "\n".join(b for b in blocks if on(b) < 10)))
    assert found == expected


def test_hinted_parts_of_articles_go_if_they_recur_on_different_pages(spark):
    page = "<article><p>Text {}.</p><div class='newsletter-call'>Write to us.</div><div class='alert-levels'>Level {}.</div></article>"
    rows = [(k, "http://a.example/", page.format(k, k)) for k in range(20)] + [(k, "http://b.example/", page.format(0, 0)) for k in range(20, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages, page_text.site_templates(pages)).collect()}
    assert found == {k: f"Text {k}.\nLevel {k}." if k < 20 else "Text 0.\nWrite to us.\nLevel 0." for k in range(40)}
