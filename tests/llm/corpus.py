"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENTS = (
    StructType().add("doc_id", "long").add("text", "string").add("lang", "string")
)
DOCUMENTS = DOCUMENTS.add("source", "string").add("n_chars", "long")
BENCHMARK = StructType().add("item_id", "long").add("text", "string")
PAGES = StructType().add("page_id", "long").add("url", "string").add("html", "string")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key row kept rank piece length offset score shard slot fingerprint component_id tokens "
    "n_words n_lines n_dropped keep_bitmap training held_out item_id payload digest size string "
    "text_key judged_as copy_no _cell _fraction a.b"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ou ing ly wh sh".split(),
    "de": "en sch ch ge ung keit ver ein ü ä ß pf tz lich au zu".split(),
    "fi": "aa ää kk ssa lla nen ko yy tt uo vä sta ki jä mm".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate pseudo-words resembling `lang`. Texts from different seeds share no passages."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    """Build a row of the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from row dicts or texts, using each text's index as its ID."""
    records = [
        row if isinstance(row, dict) else document(n, row) for n, row in enumerate(rows)
    ]
    return make_df(spark, records, DOCUMENTS)


BOILERPLATE = "All Rights Reserved by the Émile Example Publishing House"
QUESTION = generate_prose(900, 30)


def edge_case_documents() -> list[dict]:
    """Return normal documents plus nulls, duplicate rows and IDs, unusual Unicode and long text."""
    shared_passage = generate_prose(901, 90)
    rows = [
        document(
            n,
            f"{generate_prose(n, 40 + n, lang)}.\n{generate_prose(-n, 9, lang)}",
            lang,
            f"site{n % 3}",
        )
        for n, lang in enumerate(["en", "de", "en"] * 20, 1)
    ]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "one",
        "Two words",
        "1234 #$% 5678",
        "no break em\x1cfile\x85next İß ǅ J̌ é 😀 <|endoftext|> it's...",
        "J̌am, İs. <|ENDOFTEXT|> Word.'s a,b x.́ \x00",
        "漢字かな交じり文" * 30,
        "a" * 3000,
        "spam and eggs " * 200,
        generate_prose(902, 30_000),
        f"{generate_prose(903, 50)} {shared_passage} {generate_prose(904, 50)}",
        f"{shared_passage}\n{generate_prose(905, 60)}",
        f"{generate_prose(906, 40)} {QUESTION.upper()} {generate_prose(907, 140)}",
        *(
            f"{generate_prose(910 + n, 30)}\n {BOILERPLATE}\r\n\n{generate_prose(920 + n, 30)}"
            for n in range(5)
        ),
        *[generate_prose(908, 120)] * 3,
    ]
    rows += [document(100 + n, text) for n, text in enumerate(texts)]
    return [
        *rows,
        rows[40],
        rows[40],
        document(2, generate_prose(930, 70)),
        document(None, f"{generate_prose(931, 70)}\n{BOILERPLATE}"),
        document(None, None, None, None),
        document(-(2**63), generate_prose(932, 70), None, "web"),
        document(2**63 - 1, generate_prose(933, 70), "en", None),
    ]
