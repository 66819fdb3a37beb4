"""Small corpus tables. All texts, pages, chat turns and credentials are synthetic test data."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ARROW_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

COMMON_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und das von zu mit sich ein nicht".split(),
}
SYLLABLES = "ba ke li mo nu ra se ti vo zu schä pfe".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301x",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null",
    "😀 漢字かな 😀😀 \ufeff \ufffd ▁ a▁b ▁▁c",
    "<s> </s> <unk> <0x0A> <|endoftext|> a<|startoftext|>b it's 1234",
    "line\nline\n\n \nline\r\nline",
]


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES, k=3)) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def documents(texts: Iterable[str | None], lang: str = "en") -> list[tuple]:
    return [
        (n, text, lang, f"src{n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return normal, edge-case and very long documents, with nulls and duplicate texts, rows and ids."""
    texts = [
        *map(prose, range(20)),
        *EDGE_CASE_TEXTS,
        prose(20, 30_000),
        "x" * 50_000,
        *[prose(1)] * 2,
    ]
    rows = documents(texts)
    return [
        *rows,
        rows[2],
        (3, prose(21), "en", "src0", None),
        (None, prose(22), None, None, None),
        (None, prose(4), "en", "src1", 0),
        (-(2**63), prose(23), "xx", "", 0),
        (None, None, None, None, None),
    ]


def make_edge_case_pages() -> list[tuple]:
    html = f"<p>{prose(0)}</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    return [
        (5, "http://A.Example.NET/en/x?q=/de/", html),
        (3, "https://example.com/de/#top", html),
        (3, "https://example.com/de/#top", html),
        (9, "http://example.net", html),
        (None, "http://notexample.com/de/", html),
        (10, None, None),
        (11, "", ""),
        (12, "no scheme/de/", "é" * 50),
        (13, "x://a.org/fr/ b\r\nWARC-Type: forged", "é" * 50),
        (14, "http://ÉCOLE.net?x=http://a.org/fr/", "a" * 99),
        (15, "http://user@b.net:80/", "a" * 99),
        (-16, "://net/" + "long/" * 20_000, prose(1, 300_000)),
    ]


def make_edge_case_embeddings() -> list[tuple]:
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [infinity, 1.0]]
    return [
        *[(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=100)],
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, -0.0], 1),
        (3, [1e-44, 0.0], 1),
        (None, [1.0, 0.1], 1),
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [-1.0, 0.0], 1),
    ]


def make_edge_case_conversations() -> list[tuple]:
    """Return random turns with nulls, ties and duplicates.

    The data is skewed: conversation 0 has over a third of the rows.
    """
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [
        None,
        "",
        " \t\x0b",
        "\u00a0",
        "Cut off",
        "Fine.\x85",
        "Yes!\r\n",
        "😀?",
        "a:b\nc.",
    ]

    def make_row(n: int) -> tuple:
        conv_id = rng.choice([0] * 30 + [None, -(2**63), *range(1, 50)])
        turn = rng.choice([None, *range(-2, 90 if conv_id == 0 else 9)])
        return conv_id, turn, rng.choice(roles), rng.choice(texts + [f"Turn {n}."] * 9)

    rows = list(map(make_row, range(500)))
    late_system_rows = [
        (60, n, "system", "" if n != 7 else "Be brief.") for n in range(14)
    ]
    return [
        *rows,
        *rows[:9],
        *late_system_rows,
        *[(60, 14, "user", "Why?"), (60, 15, "assistant", prose(0, 30_000))],
        *[(61, n, "user", None) for n in range(8)],
        *[
            (62, None, None, None),
            (63, -(2**63), "user", "Hi."),
            (63, 2**63 - 1, "user", "Hi?"),
        ],
    ]


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = ARROW_SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(3)


def write_corpus(
    folder: Path, extra_columns: Sequence[str] = (), **rows_by_table: Sequence[tuple]
) -> str:
    for name in ARROW_SCHEMAS:
        table = make_arrow_table(name, rows_by_table.get(name, []))
        for column in extra_columns:
            if column not in table.column_names:
                table = table.append_column(
                    column, pa.array(["extra"] * len(table), pa.string())
                )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
