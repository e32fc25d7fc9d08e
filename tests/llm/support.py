"""Test helpers and small corpora for the corpus operators. All text is synthetic."""

import io
import random
import re
import string
from contextlib import redirect_stdout

import pyarrow as pa

from poolsight.llm import frames
from poolsight.sources.files import Scratch

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SHUFFLE_PATTERN = re.compile(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)")
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "content",
        "digest",
        "salt",
        "count",
        "kept",
        "keep_id",
        "class_id",
        "block",
    ),
    *(
        "rank",
        "range",
        "total",
        "text_hash",
        "own_doc_id",
        "found",
        "label",
        "a.b",
        "two words",
    ),
)


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words; different seeds share almost no n-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + ("." if i % 12 == 11 else "") for i, word in enumerate(words)
    )


def replace_words(text, *positions, mark="zz"):
    """Replace the word at each given position with `mark` followed by that position."""
    words = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "!!! ??? ...",
    "one",
    "ONE",
    "  padded   with  runs of   spaces  ",
    "nul \0 and bell \a inside",
    "naïve café ÉCOLE e\N{COMBINING ACUTE ACCENT} ß İ",
    "日本語のテキスト\N{IDEOGRAPHIC SPACE} と \N{CLAPPER BOARD}\N{GRINNING FACE} emoji",
    "no\N{NO-BREAK SPACE} break \N{LINE SEPARATOR}\n here\x85 too",
    "<|endoftext|> <s> </s> <unk> it's we'll",
    "x" * 30_000,
    "7" * 30_000,
    "again " * 5_000,
    generate_text("very long", 40_000),
]


def make_documents_df(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame from `texts`, with IDs starting at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(df):
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(result_df):
    """Assert that the columns added by `with_conflicting_columns` are unchanged."""
    actual_df = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).distinct()
    assert actual_df.collect() == [CONFLICTING_COLUMN_NAMES]


def assert_native_plan(result_df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def record_shuffles(monkeypatch):
    """Return a list that collects `(columns, partitioning)` for each intermediate table shuffle."""
    shuffles = []
    original_table = Scratch.table
    original_checkpointed = frames.checkpointed

    def record(df):
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        for columns, partitioning in _SHUFFLE_PATTERN.findall(plan.getvalue()):
            shuffles.append((re.findall(r"(\w+)#", columns), partitioning))
        return df

    monkeypatch.setattr(
        Scratch,
        "table",
        lambda self, df, **kwargs: original_table(self, record(df), **kwargs),
    )
    monkeypatch.setattr(
        frames, "checkpointed", lambda df: original_checkpointed(record(df))
    )
    return shuffles


def collect_by_id(result_df, column, key="doc_id"):
    """Collect `column` into a dict keyed by the `key` column."""
    return {row[key]: row[column] for row in result_df.select(key, column).collect()}


def words_of(text):
    """Tokenize `text` into words, lowercasing ASCII letters."""
    return _WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_MAP))


def extract_ngrams(words, order):
    """Return all word n-grams of length `order`."""
    return [tuple(words[i : i + order]) for i in range(len(words) - order + 1)]
