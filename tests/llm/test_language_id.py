"""Language identification tests. The pages, hosts and training sentences here are synthetic."""

import pytest
from pyspark.sql.functions import col

from fetchlens.llm import markup, queries
from fetchlens.llm.language_id import UNDETERMINED, fit_text_model, identify_languages
from tests.llm.corpus import table, add_conflicting_columns

TEXTS = {
    "de": "Der schnelle Fuchs springt über den faulen Hund, und die Kinder schauen ihm dabei zu. ",
    "en": "The quick fox jumps over the lazy dog, while the children watch through the window. ",
    "fr": "Le renard rapide saute par-dessus le chien paresseux, et les enfants le regardent. ",
}


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id", "url", "html")


def make_html_page(text: str, declared_lang: str = "") -> str:
    return f'<html lang="{declared_lang}"><body><p>{text}</p></body></html>'


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TEXTS.items(), (None, "unlabelled"), ("en", None), ("fr", "")]
    return fit_text_model(add_conflicting_columns(table(spark, rows, "lang", "text")))


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    crawl = [
        (f"https://site{n}.com/", make_html_page(TEXTS["en"], "en")) for n in range(60)
    ]
    crawl += [
        (f"https://www.hund.com/{n}", make_html_page(TEXTS["de"], "de-AT"))
        for n in range(20)
    ]
    crawl += [
        (f"https://chien{n}.be/", make_html_page(TEXTS["fr"], "fr")) for n in range(15)
    ]
    cases = [
        ("https://www.hund.com/text", make_html_page(TEXTS["fr"] * 3, "en"), "fr"),
        ("https://new.com/declared", make_html_page("", "FR"), "fr"),
        ("https://WWW.hund.com:8080/host", make_html_page("42"), "de"),
        ("https://shop.hund.com/domain", None, "de"),
        ("https://new.be/learned-suffix", "", "fr"),
        ("https://new.de/known-suffix", "", "de"),
        (None, None, "en"),
        ("no address", make_html_page(TEXTS["de"] * 20_000), "de"),
    ]
    rows = [(None, *page) for page in crawl] + [
        (n, *case[:2]) for n, case in enumerate(cases)
    ]
    result = identify_languages(
        add_conflicting_columns(make_pages_df(spark, rows + rows[:1])), model
    ).collect()
    assert len(result) == len(rows) + 1
    assert all(1 / 3 <= row.confidence <= 1 for row in result)
    case_results = sorted(row for row in result if row.page_id is not None)
    assert [row.lang for row in case_results] == [language for *_, language in cases]
    assert case_results[0][3:] == ("www.hund.com", "fr", "en", "de")
    assert case_results[6][3:] == (None, None, None, "en")


def test_handles_ties_missing_labels_and_empty_input(spark, model):
    blank_page = make_pages_df(spark, [(1, None, None)])
    assert identify_languages(blank_page, model).first()[:3] == (
        1,
        "de",
        pytest.approx(1 / 3),
    )
    empty_model = fit_text_model(table(spark, [], "lang", "text"))
    assert identify_languages(blank_page, empty_model).first().lang == UNDETERMINED
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()


def test_extracts_language_and_text_from_malformed_html(spark):
    cases = {
        "<HTML class=x LANG='pt-BR'>a<script>b='</p>'</script> c&amp;<!-- d --> e": (
            "pt",
            "a c e",
        ),
        '<meta content="fr" http-equiv="Content-Language"><nav>a</nav>b<style>c': (
            "fr",
            "b",
        ),
        '<html lang="english"><p lang="de">a < b <footer>c': (None, "a < b c"),
    }
    html = col("html")
    df = table(spark, [(page,) for page in cases], "html")
    result = df.select(
        markup.extract_declared_language(html), markup.extract_visible_text(html)
    ).collect()
    assert [(language, " ".join(text.split())) for language, text in result] == list(
        cases.values()
    )


def test_extracts_host_domain_and_tld_from_urls(spark):
    cases = {
        "https://me@A.b.Example.co.uk.:80/x.de": (
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "http://example.museum?q=a b": ("example.museum", "example.museum", ""),
        "//192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
        None: ("", "", ""),
    }
    hosts = table(spark, [(url,) for url in cases], "url").select(
        markup.extract_host("url").alias("host")
    )
    result = hosts.select(
        "host", markup.extract_domain("host"), markup.extract_tld("host")
    ).collect()
    assert result == list(cases.values())


def test_text_only_accuracy_on_held_out_documents(spark, medium_data):
    docs = queries.read_documents(spark, medium_data)
    held_out = col("doc_id") % 4 == 0
    rows = docs.filter(held_out).collect()
    pages = make_pages_df(spark, [(row.doc_id, None, row.text) for row in rows])
    result = identify_languages(pages, fit_text_model(docs.filter(~held_out)))
    predictions = dict(result.select("page_id", "lang").collect())
    assert sum(predictions[row.doc_id] == row.lang for row in rows) > 0.95 * len(rows)
