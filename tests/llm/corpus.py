"""Small test corpora. All texts, pages and URLs are synthetic."""

import re
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.definitions import load_sql_definition

SYLLABLES = {
    "north": "ka ri sto vel un dri ek",
    "south": "ou mé la tion çé aux pi",
    "east": "ши во да ну ст ре ко",
}
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "row",
    "score",
    "size",
    "copies",
    "turn",
    "first",
    "payload",
    "quality",
    "odd.name",
]
QUESTION = (
    "Which of the seven bridges over the old canal was the first to be built of iron?"
)


def generate_text(rng: Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def create_texts_df(
    spark: SparkSession, texts: list[str | None], columns: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ids starting at 0."""
    arrays = [pa.array(range(len(texts)), "int64"), pa.array(texts, "string")]
    return spark.createDataFrame(pa.table(arrays, columns.split()))


def make_edge_case_documents() -> list[tuple]:
    """Return typical ``(doc_id, text, lang, source)`` rows followed by edge cases."""
    rng, languages = Random(1), [*SYLLABLES] * 20
    rows = [
        (n, generate_text(rng, rng.randint(20, 90), lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    long_text = generate_text(rng, 30_000)
    return rows + [
        (100, None, "north", "s0"),
        (101, "", None, "s1"),
        (102, " \t\n", "south", None),
        (103, "12 + 34 = 46", "north", "s2"),
        (104, "Ka", "north", "é"),
        (105, "ka", None, ""),
        (106, long_text, "north", "s3"),
        (107, f"{long_text} {QUESTION}", "north", "s3"),
        (108, "stovel" * 5000, "north", "s0"),
        (
            109,
            f"{rows[6][1]} {QUESTION.upper()} {generate_text(rng, 60)}",
            "north",
            None,
        ),
        (110, "ka\x00ri 😀 vel un", "north", "s1"),
        (-(2**40), rows[0][1], "north", "s2"),
        (2**40, rows[1][1].replace(" ", "\n"), "south", "s2"),
        rows[2],
        rows[2],
        (3, generate_text(rng, 40), "north", "s3"),
        (None, rows[4][1], "south", "s0"),
        (None, generate_text(rng, 40), "north", None),
    ]


def make_edge_case_pages() -> list[tuple]:
    def make_html(num_bytes: int) -> str:
        return "<p>é" + "x" * (num_bytes - 5)

    html_with_warc_header = "<p>a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    htmls = [
        None,
        "",
        html_with_warc_header,
        make_html(999),
        make_html(999),
        make_html(1000),
        make_html(1000),
        make_html(1000),
        make_html(2_000_000),
        "<![x <a <",
    ]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]
    return rows + [
        rows[7],
        (None, "https://site.example/a b\r\nX: y", make_html(1000)),
        (20, None, "<p>No address"),
    ]


def write_corpus(
    folder: Path, documents: list, pages: list, benchmark: list, labels: list
) -> str:
    def write_table(
        name: str, rows: list[tuple], extra_columns: list[str], **schema: str
    ) -> None:
        columns = {
            column: pa.array([row[n] for row in rows], dtype)
            for n, (column, dtype) in enumerate(schema.items())
        }
        columns |= {
            column: pa.array([column] * len(rows), "string") for column in extra_columns
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    documents_with_length = [
        (*row, row[1] and len(row[1]) or None) for row in documents
    ]
    string_fields = dict.fromkeys(["text", "lang", "source"], "string")
    write_table(
        "documents",
        documents_with_length,
        CLASHING_COLUMNS,
        doc_id="int64",
        **string_fields,
        n_chars="int64",
    )
    write_table(
        "pages",
        pages,
        [*CLASHING_COLUMNS, "text"],
        page_id="int64",
        url="string",
        html="string",
    )
    write_table(
        "benchmark", benchmark, CLASHING_COLUMNS, item_id="int64", text="string"
    )
    write_table("labels", labels, ["text", "label"], doc_id="int64", quality="int32")
    return str(folder)


def run_reference_query(name: str, corpus: str) -> list[tuple]:
    """Run the named reference query against a corpus in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages", "benchmark"):
            path = Path(corpus) / f"{table}.parquet"
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(load_sql_definition(name)).fetchall()
