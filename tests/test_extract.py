import datetime as dt
import html as htmllib
import re
from urllib.parse import urljoin

import duckdb

from schoolscope.functions import html as h
from schoolscope.operators import extract as x
from tests.conftest import assert_same_rows, duck, tables_dir

BASE = "https://schools.example/"

# Made-up listing card markup in the site's layout, for the tests only.
CARD = """<li class="school-card">
  <div class="header"><a class="name" href="/1/">Oak &amp; Elm</a></div>
  <div class="address">1 Oak St • 2 miles</div>
  <div class="gs-rating"><div class="circle-rating--search-page">8<span>/10</span></div></div>
  <div class="subratings">
    <div class="subrating"><span class="name">Test Scores</span><span class="circle-rating--xx-small">9</span></div>
    <div class="subrating"><span class="name">Equity</span></div>
  </div>
  <div class="filter-chips"><span class="filter-chip">Private</span><span class="filter-chip">Pre-K</span></div>
  <div class="user-rating"><span class="five-stars"><span class="rating-value">4</span></span></div>
  <a href="/1/reviews/">Reviews</a>
</li>"""


def test_card_golden_case():
    card = h.listing_cards(CARD, BASE)[0]
    assert card == {"school_name": "Oak & Elm", "address": "1 Oak St", "gs_rating": "8",
                    "academic_progress": None, "test_scores": "9", "equity_scores": None,
                    "school_types": ["Private", "Pre-K"], "star_rating": "4",
                    "review_link": "https://schools.example/1/reviews/",
                    "school_link": "https://schools.example/1/", "error": None}


def test_review_golden_case_and_odd_markup():
    page = """<div class="review-list-column">
      <div class="five-star-review"><div class="comment"><span>Great <span>staff</span></span></div></div>
      <div class="five-star-review"><div class="comment"><span></span></div></div>
    </div><script>var s = '<div class="comment"><span>fake</span></div>';</script>"""
    assert h.review_texts(page) == ["Great staff"]
    assert h.listing_cards("<html><body></body></html>", BASE) == []
    unnamed = h.listing_cards('<li class="school-card"><div class="address">x</div></li>', BASE)
    assert unnamed[0]["error"] == "missing name" and unnamed[0]["school_name"] is None


def test_subrating_rules():
    card = """<li class="school-card"><div class="subratings">
      <div class="subrating"><span class="circle-rating--xx-small">3</span></div>
      <div class="subrating"><span class="name">Equity</span><span class="circle-rating--xx-small">4</span></div>
      <div class="subrating"><span class="name">Equity</span><span class="circle-rating--xx-small">7</span></div>
    </div></li>"""
    c = h.listing_cards(card, BASE)[0]
    assert c["equity_scores"] == "7" and c["academic_progress"] is None


def test_review_pagination_rules():
    last = '<a class="anchor-button" href="?page=1"><span class="icon-chevron-left"></span></a>'
    right = '<a class="anchor-button" href="?page=3"><span class="icon-chevron-right"></span></a>'
    off = '<a class="anchor-button disabled" href="?page=9"><span class="icon-chevron-right"></span></a>'
    assert h.review_next_url(last + right, "https://s.example/r/") == "https://s.example/r/?page=3"
    assert h.review_next_url(right + last, "https://s.example/r/") is None
    assert h.review_next_url(right + off, "https://s.example/r/") == "https://s.example/r/?page=3"


def _render(rows) -> str:
    """Listing page markup for raw school rows (test rendering only)."""
    esc = htmllib.escape
    cards = []
    for r in rows:
        subs = "".join(
            f'<div class="subrating"><span class="name">{label}</span>'
            + (f'<span class="circle-rating--xx-small">{esc(v)}</span>' if v is not None else "")
            + "</div>"
            for label, v in (("Academic Progress", r["academic_progress"]),
                             ("Test Scores", r["test_scores"]), ("Equity", r["equity_scores"])))
        chips = "".join(f'<span class="filter-chip">{esc(t)}</span>' for t in r["school_types"])
        cards.append(
            '<li class="school-card">'
            f'<div class="header"><a class="name" href="{esc(r["school_link"])}">{esc(r["school_name"])}</a></div>'
            f'<div class="address">{esc(r["address"])} • 1.0 miles</div>'
            f'<div class="gs-rating"><div class="circle-rating--search-page">{esc(r["gs_rating"])}<span>/10</span></div></div>'
            f'<div class="subratings">{subs}</div><div class="filter-chips">{chips}</div>'
            f'<div class="user-rating"><span class="five-stars"><span class="rating-value">{esc(r["star_rating"])}</span></span></div>'
            f'<a class="reviews" href="{esc(r["review_link"])}">Reviews</a></li>')
    return "<html><body><ol>" + "\n".join(cards) + "</ol></body></html>"


def test_listing_round_trip(spark):
    """Raw rows rendered as cards come back unchanged through the extraction job."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT DISTINCT school_name, address, gs_rating, academic_progress, test_scores, equity_scores,
               school_types, star_rating, review_link, school_link, city
        FROM '{tables_dir("sf0.01")}/raw_schools.parquet'
        WHERE address IS NOT NULL AND gs_rating IS NOT NULL AND star_rating IS NOT NULL
          AND starts_with(review_link, 'http') AND school_link IS NOT NULL
          AND regexp_full_match(school_name, '[^\\s].*[^\\s]') AND NOT contains(address, '•')
          AND academic_progress IS NOT NULL AND test_scores IS NOT NULL AND equity_scores IS NOT NULL
          AND NOT regexp_matches(school_name || address, '\\s\\s|\\n')
        ORDER BY school_name, address LIMIT 60""").df().to_dict("records")
    for r in rows:
        r["school_types"] = list(r["school_types"])
    pages = spark.createDataFrame(
        [(i + 1, f"https://schools.example.test/page/{i}", "Test City", "e", 1,
          dt.datetime(2026, 1, 1), _render(rows[i * 20:(i + 1) * 20])) for i in range(3)],
        "page_id long, url string, city string, grade_key string, page_no int, "
        "fetched_at timestamp, html string")
    got = x.collect_school_listings(pages, "run-1", dt.datetime(2026, 1, 1)).toPandas()
    assert len(got) == len(rows)
    want = {(r["school_name"], r["address"], r["gs_rating"].strip(), r["review_link"]) for r in rows}
    have = {(r.school_name, r.address, r.gs_rating, r.review_link) for r in got.itertuples()}
    assert have == want
    assert set(got["batch_id"]) == {"run-1"} and got["error"].isna().all()


def test_pending_listing_pages_brute_force(spark):
    root = tables_dir("sf0.1")
    pages = duckdb.connect().execute(
        f"SELECT url, city, grade_key, page_no, html FROM '{root}/listing_pages.parquet'").fetchall()
    fetched = {p[0] for p in pages}
    expect = {}
    for url, city, grade, no, page in pages:
        body = re.sub(r"<script.*?</script>", "", page, flags=re.S)
        m = re.search(r'<a class="next_page" href="([^"]+)"', body)
        if m:
            nxt = urljoin(url, htmllib.unescape(m.group(1)))
            if nxt not in fetched:
                expect[nxt] = min(expect.get(nxt, (no + 1, city, grade)), (no + 1, city, grade))
    got = {r.url: (r.page_no, r.city, r.grade_key) for r in x.pending_listing_pages_job(spark, root).collect()}
    assert got == expect


def test_fetch_queue_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        assert_same_rows(x.review_fetch_queue_job(spark, tables_dir(folder)),
                         duck(x.REVIEW_FETCH_QUEUE_SQL, tables_dir(folder)))


def test_review_expansion_repeats_school_rows(spark):
    schools = spark.createDataFrame(
        [("A", "1 St", "https://s.example/a/reviews/", "r1", dt.datetime(2026, 1, 1))] * 2
        + [("B", "2 St", "n/a", "r1", dt.datetime(2026, 1, 1))],
        "school_name string, address string, review_link string, batch_id string, extracted_at timestamp")
    page = ('<div class="review-list-column"><div class="five-star-review"><div class="comment">'
            '<span>Nice &amp; calm</span></div></div></div>')
    pages = spark.createDataFrame(
        [(1, "https://s.example/a/reviews/", "https://s.example/a/reviews/", 1, dt.datetime(2026, 1, 1), page),
         (2, "https://s.example/a/reviews/", "https://s.example/a/reviews/", 1, dt.datetime(2026, 1, 2), page)],
        "page_id long, url string, review_link string, page_no int, fetched_at timestamp, html string")
    rows = x.collect_school_reviews(schools, pages, "r1", "b", dt.datetime(2026, 2, 1)).collect()
    assert sorted((r.school_name, r.review_text) for r in rows) == [("A", "Nice & calm")] * 2


def test_review_expansion_shuffles_texts_not_pages(spark):
    """A link with most of the texts meets all its school rows, and page markup crosses no keyed shuffle."""
    hot, cold = "https://s.example/hot/", "https://s.example/cold/"
    schools = spark.createDataFrame(
        [(name, "1 St", hot, "r1", dt.datetime(2026, 1, 1)) for name in "ABC"]
        + [("D", "1 St", cold, "r1", dt.datetime(2026, 1, 1))],
        "school_name string, address string, review_link string, batch_id string, extracted_at timestamp")

    def page(texts):
        return "".join('<div class="review-list-column"><div class="five-star-review"><div class="comment">'
                       f"<span>Text {i}</span></div></div></div>" for i in range(texts))

    pages = spark.createDataFrame(
        [(1, hot, hot, dt.datetime(2026, 1, 1), page(200)), (2, cold, cold, dt.datetime(2026, 1, 1), page(1)),
         (3, "https://s.example/other/", "https://s.example/other/", dt.datetime(2026, 1, 1), page(5))],
        "page_id long, url string, review_link string, fetched_at timestamp, html string")
    found = x.collect_school_reviews(schools, pages, "r1", "b", dt.datetime(2026, 2, 1))
    assert {r.school_name: r["count"] for r in found.groupBy("school_name").count().collect()} == {
        "A": 200, "B": 200, "C": 200, "D": 1}
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan)
    assert moved and not any("html" in columns for columns in moved)


def test_odd_pages_run_through_every_extraction_job(spark):
    """Pages with missing elements, repeats and junk still give well-formed rows."""
    root = tables_dir("odd")
    report = x.listing_extraction_report_job(spark, root).collect()
    cards = x.collect_school_listings(spark.read.parquet(f"{root}/listing_pages.parquet"), "odd-run",
                                      dt.datetime(2026, 1, 1)).collect()
    assert len(report) == spark.read.parquet(f"{root}/listing_pages.parquet").count()
    assert sum(r.unnamed_cards for r in report) >= sum(1 for c in cards if c.error) >= 0
    assert all((c.school_name is None) == (c.error == "missing name") for c in cards)
    assert all(c.school_types is not None for c in cards)
    reviews = x.collect_school_reviews_job(spark, root, batch_id="odd", extracted_at=dt.datetime(2026, 1, 1),
                                           table="raw.odd_reviews").collect()
    assert all(r.review_text and r.review_text == r.review_text.strip() for r in reviews)
    x.pending_review_pages_job(spark, root).collect()


def _response_gaps_by_hand(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    run = con.execute(f"SELECT batch_id FROM '{folder}/raw_schools.parquet' "
                      "ORDER BY extracted_at DESC, batch_id DESC LIMIT 1").fetchone()[0]
    links = {}
    for (link,) in con.execute(f"SELECT review_link FROM '{folder}/raw_schools.parquet' "
                               "WHERE batch_id = ?", [run]).fetchall():
        if link is not None and link.startswith("http"):
            links[link] = links.get(link, 0) + 1
    latest = {}
    for pid, url, link, fetched, page in con.execute(
            f"SELECT page_id, url, review_link, fetched_at, html FROM '{folder}/review_pages.parquet'").fetchall():
        if link in links and (url not in latest or (fetched, pid) > latest[url][:2]):
            latest[url] = (fetched, pid, link, page)
    per_link = {}
    for fetched, _, link, page in latest.values():
        pages, texts, last = per_link.get(link, (0, 0, fetched))
        per_link[link] = (pages + 1, texts + len(h.review_texts(page)), max(last, fetched))
    return {link: (links[link], pages, last.replace(tzinfo=None)) for link, (pages, texts, last) in per_link.items() if texts == 0}


def test_response_gaps_match_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        got = {r.review_link: (r.school_rows, r.stored_pages, r.last_fetched_at)
               for r in x.review_response_gaps_job(spark, tables_dir(folder)).collect()}
        assert got == _response_gaps_by_hand(tables_dir(folder))


def test_response_gaps_count_only_the_latest_fetch(spark):
    schools = spark.createDataFrame(
        [("A", "https://s.example/a/", "r1", dt.datetime(2026, 1, 1)),
         ("B", "https://s.example/b/", "r1", dt.datetime(2026, 1, 1)),
         ("C", "https://s.example/c/", "r0", dt.datetime(2025, 1, 1))],
        "school_name string, review_link string, batch_id string, extracted_at timestamp")
    full = ('<div class="review-list-column"><div class="five-star-review"><div class="comment">'
            '<span>Fine</span></div></div></div>')
    empty = '<div class="review-list-column"></div>'
    pages = spark.createDataFrame(
        [(1, "https://s.example/a/", "https://s.example/a/", dt.datetime(2026, 1, 1), full),
         (2, "https://s.example/a/", "https://s.example/a/", dt.datetime(2026, 1, 2), empty),
         (3, "https://s.example/b/", "https://s.example/b/", dt.datetime(2026, 1, 2), empty),
         (4, "https://s.example/b/?page=2", "https://s.example/b/", dt.datetime(2026, 1, 3), full),
         (5, "https://s.example/c/", "https://s.example/c/", dt.datetime(2026, 1, 3), empty)],
        "page_id long, url string, review_link string, fetched_at timestamp, html string")
    rows = x.review_response_gaps(schools, pages).collect()
    assert [(r.review_link, r.school_rows, r.stored_pages) for r in rows] == [("https://s.example/a/", 1, 1)]
