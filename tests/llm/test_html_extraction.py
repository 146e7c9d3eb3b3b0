"""Test HTML extraction on pages with known main text."""

import html
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import run_corpus_sql, random_text
from tests.support import assert_rows_equal
from tillwater.llm import queries
from tillwater.llm.arrays import sizes_to_offsets
from tillwater.llm.fingerprints import (
    find_shared_fingerprints,
    compress_sorted_ints,
    unpack,
)
from tillwater.llm.html_blocks import page_blocks
from tillwater.llm.html_extraction import (
    _assign_shards,
    extract_main_text,
    extract_texts_from_blocks,
)
from tillwater.llm.suffix_array import count_pages_sharing_runs, build_suffix_array
from tillwater.sources.tables import create_small_df

PAGES_SCHEMA = "page_id long, url string, html string"
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=25)


@given(TOKEN_LISTS, st.integers(1, 9))
def test_suffixes_are_sorted_to_given_depth(tokens, depth):
    order, _ = build_suffix_array(np.array(tokens, int), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )


@given(st.lists(TOKEN_LISTS, min_size=1, max_size=5), st.integers(1, 5))
def test_shared_run_page_counts_match_brute_force(pages, length):
    runs = [
        [tuple(page[i : i + length]) for i in range(len(page) - length + 1)]
        for page in pages
    ]
    expected = [
        max(
            [1]
            + [
                sum(run in other for other in runs)
                for run in page_runs[max(0, i - length + 1) : i + 1]
            ]
        )
        for page, page_runs in zip(pages, runs)
        for i in range(len(page))
    ]
    offsets = sizes_to_offsets([len(page) for page in pages])
    assert (
        count_pages_sharing_runs(
            np.array(sum(pages, []), int), offsets, length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;\n b&#233;<b>c</b><br>d<p>e</i></div>f", "a & béc d e f"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x < y",
            "x < y",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav>a<aside>s</aside><footer>f</footer>",
            "a",
        ),
        ("<p class='cookie-notice'>c<p>a<p hidden>h<p style='display: none'>h", "a"),
        (
            "x<article><header><h1>T</h1>by</header>a<form>f</form><div id=ad1>b</div></article>",
            "T a",
        ),
        ("<article>a</article><div id=comments><article>reader</article></div>", "a"),
        (
            "<body class=menu><form><div class=has-sidebar>x<main>a</main></div></form>",
            "a",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>see <a>it</a> now",
            "see it now",
        ),
        ("<p class='post comments-open'>a<p class='post comment'>reader", "a"),
        (
            "<h1>T</h1><div class=post>the long story</div><div>end</div>",
            "T the long story",
        ),
        (
            "a<![if x]>b<![?]>&#" + "9" * 5000 + ";<a href='cut",
            "ab\N{REPLACEMENT CHARACTER}",
        ),
        (
            "<pre>f() <span class=hljs-comment># why</span></pre><p class=comment>no",
            "f() # why",
        ),
        (
            "<main><h2 id=binary-search>B</h2><h2><i id=Social_life>S</i></h2><h2 class=share>x",
            "B S",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(source, text):
    assert extract_texts_from_blocks([page_blocks(source)], 6) == [text]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-&#[]=\"' x1;", "<![", "<p", "</", "<li>", "<script>", "&#x"]
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(block.text for block in page_blocks("".join(fragments)))


def unmarked_page(*paragraphs: str, teaser: int = 0) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=x><div>Home</div><div>News</div><div>Shop</div></div><div class=y>{body}</div>"
        f"<div class=z>{random_text(30, -1 - teaser, 'qrstuv')}</div>"
    )


def test_suffix_array_removes_unmarked_boilerplate(spark):
    quote = random_text(20, 1000)
    footer = "Thank you for reading this story"
    bodies = [
        [random_text(60, n), *[quote] * (n % 3 == 0), random_text(9, n + 500)]
        for n in range(90)
    ]
    bodies += [bodies[1], bodies[2][:1]]
    rows = [
        (
            n,
            f"https://Busy.example:8080/{n}",
            unmarked_page(*body, footer, teaser=n % 2),
        )
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(
        create_small_df(spark, rows, PAGES_SCHEMA), keep=["page_id"], shard_bytes=40_000
    )
    assert_rows_equal(result_df, [(n, " ".join(body)) for n, body in enumerate(bodies)])


def test_removes_rare_boilerplate_across_shards(spark):
    bodies = [random_text(60, n) for n in range(60)]
    notice = f"<div class=w>{random_text(20, 1000)}</div>"
    rows = [
        (n, "http://a.example/", unmarked_page(body) + notice * (n < 3))
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(
        create_small_df(spark, rows, PAGES_SCHEMA), keep=["page_id"], shard_pages=10
    )
    assert_rows_equal(result_df, list(enumerate(bodies)))


def test_duplicate_and_empty_pages_do_not_prevent_boilerplate_detection(spark):
    bodies = [random_text(60, n) for n in range(8)]
    stub_pages = ["Gone", "", None] * 100
    sources = [*map(unmarked_page, bodies), *stub_pages]
    pages = create_small_df(
        spark,
        [(n, "http://a.example/", s) for n, s in enumerate(sources)],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(pages, keep=["page_id"], shard_pages=10)
    assert_rows_equal(
        result_df, [(n, text or "") for n, text in enumerate(bodies + stub_pages)]
    )


def test_sharded_and_unsharded_results_match(spark, either_method):
    rng = np.random.default_rng(0)
    tags = ["div", "p", "h1", "article", "section", "main"]

    def generate_page(n_phrases: int) -> str:
        def generate_block(tag_index: int) -> str:
            seeds = rng.integers(
                0, 1 + n_phrases * tag_index**2, rng.integers(1, 4)
            ).tolist()
            text = " ".join(random_text(1 + (seed + 7) % 13, seed) for seed in seeds)
            return f"<{tags[tag_index]}>{text}</{tags[tag_index]}>"

        return "".join(
            map(generate_block, rng.integers(0, len(tags), rng.integers(0, 7)))
        )

    pages_by_host = {
        f"http://h{n}.example/": [generate_page(n) for _ in range(40)] * 2
        for n in (1, 4, 50)
    }
    pages_by_host["http://versions.example/"] = [
        unmarked_page(f"{random_text(80, 1)} v{n}") for n in range(9)
    ]
    pages_by_host["http://short.example/"] = [f"word{n}" for n in range(9)]
    pages_by_host["http://small.example/"] = [
        unmarked_page(random_text(60, n)) for n in range(3)
    ]
    pages_by_host[None] = [unmarked_page(random_text(60, n)) for n in range(9)]
    rows = [
        (url, source) for url, sources in pages_by_host.items() for source in sources
    ]
    pages = create_small_df(
        spark, [(n, *row) for n, row in enumerate(rows)], PAGES_SCHEMA
    )
    unsharded = list(map(tuple, extract_main_text(pages).collect()))
    assert_rows_equal(extract_main_text(pages, shard_pages=4), unsharded)


@given(
    st.lists(
        st.sets(st.integers(0, 300) | st.integers(0, 2**32 - 1)), min_size=1, max_size=4
    )
)
def test_finds_shared_fingerprints_in_compressed_sets(sets):
    shared = find_shared_fingerprints(
        [compress_sorted_ints(np.array(sorted(values), np.int64)) for values in sets]
    )
    expected = [
        sorted(n for n in values if sum(n in other for other in sets) > 1)
        for values in sets
    ]
    assert [unpack(packed).tolist() if packed else [] for packed in shared] == expected


def measure_peak_disk_usage(spark, action: Callable[[], list]) -> tuple[list, int]:
    """Run an action and return its result and peak shuffle and checkpoint disk usage in bytes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    scratch_dirs = [
        *(directory.getPath() for directory in local_dirs),
        spark.conf.get("spark.checkpoint.dir"),
    ]

    def list_files() -> set[str]:
        entries = (entry for directory in scratch_dirs for entry in os.walk(directory))
        return {
            os.path.join(parent, name) for parent, _, names in entries for name in names
        }

    existing_files = list_files()
    peak_bytes = 0
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not done:
            done = wait([future], 0.05).done
            with suppress(FileNotFoundError):
                peak_bytes = max(
                    peak_bytes, sum(map(os.path.getsize, list_files() - existing_files))
                )
    return future.result(), peak_bytes


def test_large_host_disk_usage_stays_close_to_compressed_input_size(spark, tmp_path):
    bodies = [random_text(1500, n) for n in range(600)]
    path = tmp_path / "pages.parquet"
    columns = {
        "url": ["http://a.example/"] * 600,
        "html": list(map(unmarked_page, bodies)),
    }
    pq.write_table(pa.table(columns), path, compression="snappy")
    pages = spark.read.parquet(str(path))
    rows, peak_bytes = measure_peak_disk_usage(
        spark, lambda: extract_main_text(pages, keep=[]).collect()
    )
    assert sorted(row.text for row in rows) == sorted(bodies)
    assert 0.5 < peak_bytes / path.stat().st_size < 1.2


def test_heavily_duplicated_page_is_counted_once_and_extracted_normally(
    spark, either_method
):
    bodies = [random_text(60, n) for n in range(30)]
    notice = f"<div class=w>{random_text(20, 1000)}</div>"
    leads = [random_text(15, 100 + n) for n in range(30)]
    sources = [
        f"<section>{leads[n]}</section>{unmarked_page(body)}{notice * (n < 2)}"
        for n, body in enumerate(bodies)
    ]
    page_ids = [0, 1, 2] * 100 + list(range(30))
    pages = create_small_df(
        spark, [(n, "http://a.example/", sources[n]) for n in page_ids], PAGES_SCHEMA
    )
    result_df = extract_main_text(pages, keep=["page_id"], shard_bytes=8000)
    assert_rows_equal(result_df, [(n, f"{leads[n]} {bodies[n]}") for n in page_ids])


def test_duplicate_rows_do_not_cause_shard_skew(spark):
    values = {"host": "a.example", "html": "Gone", "n_shards": 40, "host_bytes": 16_000}
    df = spark.range(4000, numPartitions=1).select(
        *(F.lit(values[k]).alias(k) for k in values)
    )
    shards = _assign_shards(df, [], shard_pages=100, shard_bytes=1 << 20).toPandas()
    assert shards.is_counted.sum() == 1 and (~shards.is_stand_in).sum() == 4000
    assert shards.shard.value_counts().max() < 300


def test_preserves_timestamp_column_for_any_host_size(spark):
    rows = [(n, f"http://h{min(n, 1)}.example/", f"word{n}") for n in range(9)]
    pages = create_small_df(spark, rows, PAGES_SCHEMA).withColumn(
        "at", F.timestamp_seconds("page_id")
    )
    result_df = extract_main_text(pages, keep=["at"], shard_pages=4)
    assert_rows_equal(
        result_df.select(F.unix_seconds("at"), "text"),
        [(n, text) for n, _, text in rows],
    )


def test_drops_unique_teaser_in_boilerplate_slot_but_keeps_lead_and_quote():
    def make_sections(n: int) -> list[str]:
        quote = random_text(15, 300 + max(n, 3))
        return [
            random_text(15, 100 + n),
            random_text(60, n),
            quote,
            random_text(60, 200 + n),
        ]

    def make_page(n: int) -> str:
        lead, opening, quote, ending = make_sections(n)
        body = f"{opening}<blockquote>{quote}</blockquote><p>{ending}"
        return f"<div class=w>{lead}</div>{unmarked_page(body, teaser=max(n, 3))}"

    texts = extract_texts_from_blocks([page_blocks(make_page(n)) for n in range(12)], 6)
    for n, text in enumerate(texts):
        assert text == " ".join(make_sections(n))


def test_preserves_text_of_near_duplicate_articles():
    body = random_text(80, 1)
    versions = [f"{body} edit{n}" for n in range(9)]
    assert (
        extract_texts_from_blocks(
            [page_blocks(unmarked_page(text)) for text in versions], 6
        )
        == versions
    )
    semantic_pages = [
        page_blocks(f"<article><h1>Big news</h1><p>{text}</article>")
        for text in versions
    ]
    assert extract_texts_from_blocks(semantic_pages, 6) == [
        f"Big news {text}" for text in versions
    ]


def test_handles_edge_case_rows_and_processes_hosts_independently(spark):
    shared_text = random_text(12, 1)
    unique_texts = [random_text(30, seed) for seed in range(2, 6)]
    urls = ["http://a.example/", "http://b.example/", None, "no address"]
    rows = [
        (n, url, f"<div>{shared_text}</div><p>{unique_texts[n]}")
        for n, url in enumerate(urls)
    ]
    expected = [
        (n, url, f"{shared_text} {unique_texts[n]}") for n, url in enumerate(urls)
    ]
    no_markup_rows = [
        (None, urls[0], None),
        (5, urls[0], ""),
        (6, "http://c.example", random_text(80_000, 9)),
    ]
    pages = create_small_df(spark, [*rows, rows[0], *no_markup_rows], PAGES_SCHEMA)
    pages = pages.withColumns({"host": F.lit("clash"), "text": F.lit("clash")})
    expected += [
        expected[0],
        *((n, url, text or "") for n, url, text in no_markup_rows),
    ]
    assert_rows_equal(
        extract_main_text(pages, keep=["page_id", "url", "text"]), expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def article(source: str) -> str:
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def replace_semantic_tags(source: str) -> str:
    source = re.sub("</(nav|footer|article)>", "</div>", source.replace('"ad"', "xad"))
    return re.sub("<(nav|footer|article)>", r"<div class=x\1>", source)


def test_repeat_detection_alone_extracts_articles_for_any_host_size(large_tables):
    sql = "SELECT list(html) FROM pages GROUP BY lower(split_part(url, '/', 3))"
    pairs = [
        (text, article(source))
        for (sources,) in run_corpus_sql(sql, large_tables)
        for text, source in zip(
            extract_texts_from_blocks(
                [page_blocks(replace_semantic_tags(source)) for source in sources], 6
            ),
            sources,
        )
    ]
    assert all(expected in text for text, expected in pairs)
    assert np.mean([text == expected for text, expected in pairs]) >= 0.98


def test_repeat_detection_alone_extracts_articles_for_largest_sample_host(large_tables):
    host_expr = "split_part(url, '/', 3)"
    sql = f"SELECT html FROM pages WHERE {host_expr} = (SELECT mode({host_expr}) FROM pages)"
    sources = [source for (source,) in run_corpus_sql(sql, large_tables)]
    pages = [page_blocks(replace_semantic_tags(source)) for source in sources]
    accuracy, baseline_accuracy = (
        np.mean(
            [
                text == article(s)
                for text, s in zip(
                    extract_texts_from_blocks(pages, min_repeat), sources
                )
            ]
        )
        for min_repeat in (6, None)
    )
    assert accuracy >= 0.98 and baseline_accuracy == 0


def test_query_extracts_article_from_every_sample_page(spark, large_tables):
    pages = run_corpus_sql("SELECT page_id, url, html FROM pages", large_tables)
    expected = [(*keys, text := article(source), len(text)) for *keys, source in pages]
    assert_rows_equal(queries.page_main_texts(spark, large_tables), expected)
