"""Clean documents line by line, then judge what is left of them.

Each line is tested first: for its marks and how it ends, for menus and runs of
links, and for boilerplate. Lines that fail go. A document
that loses too much of its text that way is rejected. All of it is SQL
expressions on one row at a time, so the rules run inside the scan and nothing
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.expressions import once, set_aside

#: A line with this share of symbols to words, or more, is markup or noise.
MOST_SYMBOLS_PER_WORD = 0.5
#: A line of at least so many words, with two bars or more and this share of them to words, is a menu.
LEAST_MENU_WORDS = 4
MOST_BARS_PER_WORD = 0.25
#: So many lines in a row, each of a few words without a mark at its end, are a menu too.
LEAST_LINKS = 4
MOST_LINK_WORDS = 4
MOST_LINK_CHARS = 40
#: Exclamation marks to words from which a line is shouting.
MOST_SHOUTS_PER_WORD = 0.5
#: Share of a line's words in boilerplate phrases from which the line is boilerplate.
LEAST_BOILERPLATE = 0.3
#: Words up to which a line with a sign of rights or a count of comments is a notice.
MOST_NOTICE_WORDS = 20
#: Share of a document's words that its failing lines may hold.
MOST_WORDS_LOST = 0.3
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies|enable javascript"
    r"|click here to|sign up for our newsletter|share on (facebook|twitter)|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|politique de confidentialité|política de privacidad)\b"
)
NOTICE = (
    r"(?i)©|\bcopyright (\(c\) )?[12][0-9]{3}\b"
    r"|^\W*[0-9][0-9.,]*k? (comments?|shares?|likes?|views?|replies)\W*$|^\W*page [0-9]+ of [0-9]+\W*$"
)
#: The end of a text that goes on elsewhere.
CUT_OFF = r"(?i)(…|\.\.\.)[\s\[(]*(read more|continue reading|weiterlesen|lire la suite|leer más)\W*$"
_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"
# Latin-1 only, as Java looks other characters up one by one, several times as slowly.
_SYMBOLS, _BARS = "#*$%&<>", "|»·"
_ENDED = r"[\p{Po}\p{Pe}\p{Pf}\p{Pd}]\s*$"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _only(text: Column, letters: str) -> Column:
    """The characters of ``text`` that are among ``letters``."""
    return F.regexp_replace(text, f"[^{letters}]+", "")


def _measured(line: Column) -> Column:
    """A line with what the rules ask for more than once: its number of words, and its marks."""
    return F.struct(
        line.alias("line"),
        F.regexp_count(line, F.lit(_WORD)).alias("words"),
        _only(line, _SYMBOLS + _BARS + "!").alias("marks"),
    )


def _line_fails(measured: Column) -> Column:
    """Whether a line with words is menu, markup, shouting, boilerplate or breaks off."""
    line, words, marks = measured["line"], measured["words"], measured["marks"]
    held = lambda letters: F.length(_only(marks, letters))
    phrases = F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(1))
    in_phrases = F.size(F.split(F.array_join(phrases, " "), " "))
    marked = (
        (held(_SYMBOLS) >= MOST_SYMBOLS_PER_WORD * words)
        | ((words >= LEAST_MENU_WORDS) & (held(_BARS) >= F.greatest(F.lit(2), MOST_BARS_PER_WORD * words)))
        | ((words > 2) & (held("!") >= MOST_SHOUTS_PER_WORD * words))
    )
    return (
        ((marks != "") & marked)
        | ((words <= MOST_NOTICE_WORDS) & line.rlike(NOTICE))
        | line.rlike(CUT_OFF)
        | (line.rlike(BOILERPLATE) & (in_phrases >= LEAST_BOILERPLATE * words))
    )


def _in_menu(lines: Column) -> Column:
    """For each measured line 'm' if it is one of a run of links, else another letter; null if there is no run.

    Up to two empty lines may part the links. List items that begin with a
    digit or a mark are no links.
    """
    link = lambda x: (
        (x["words"] <= MOST_LINK_WORDS)
        & (F.length(x["line"]) <= MOST_LINK_CHARS)
        & x["line"].rlike(r"^\s*\p{L}")
        & ~x["line"].rlike(_ENDED)
    )
    kinds = F.array_join(F.transform(lines, lambda x: F.when(x["words"] == 0, "_").when(link(x), "l").otherwise("t")), "")
    # A link is in a run if, for some k, k links stand right before it and the rest of the run right after it.
    around = [f"(?<={'l_{0,2}' * k})l(?={'_{0,2}l' * (LEAST_LINKS - 1 - k)})" for k in range(LEAST_LINKS)]
    return once(kinds, lambda k: F.when(k.rlike(around[0]), F.split(F.regexp_replace(k, "|".join(around), "m"), "")))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur twice or more.

    The windows' hashes are sorted with their places, so equal ones stand side
    by side; each repeated window then adds the words up to the next one.
    """

    def joined(hashes: Column, after: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + after)))

    def windows(pairs: Column) -> Column:
        # Hashes of 2 words make those of 4, and these those of 8; the last 7 places have no whole window.
        return F.slice(once(joined(pairs, 2), lambda fours: joined(fours, 4)), F.lit(1), F.size(pairs) - 7)

    def covered(held: Column) -> Column:
        ordered = F.array_sort(F.transform(held, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(o: Column) -> Column:
            again = lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"])
            marked = F.transform(o, lambda x, k: F.when(F.coalesce(again(x, k), F.lit(False)), x["i"]).otherwise(-1))
            return F.array_sort(F.filter(marked, lambda i: i >= 0))

        last = lambda p: F.transform(p, lambda i, k: F.least(F.lit(8), F.coalesce(F.get(p, k + 1) - i, F.lit(8))))
        return once(once(ordered, places), lambda p: F.aggregate(last(p), F.lit(0), lambda a, x: a + x))

    twice = lambda held: F.when(F.size(F.array_distinct(held)) < F.size(held), covered(held)).otherwise(0)
    return F.when(F.size(words) >= 9, once(once(joined(words, 1), windows), twice)).otherwise(0)


def clean_lines(documents: DataFrame) -> DataFrame:
    """Apply the line rules to ``documents`` (any columns, among them text).

    Adds the struct ``rules``: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, and clean_text, the text without its
    failing lines. A document fails the base rules with fewer than 20 words or
    with over 30 % of its words in repeated 8-word windows; it is kept if it
    passes them and its failing lines hold at most ``MOST_WORDS_LOST`` of its
    words. A null text has no words and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        text.alias("text"),
        _words(text).alias("words"),
        F.transform(F.split(text, "\n", -1), _measured).alias("lines"),
    )
    good = lambda menu: F.filter(
        "lines", lambda x, i: (x["words"] == 0) | ~(F.coalesce(F.get(menu, i) == "m", F.lit(False)) | _line_fails(x))
    )
    steps = steps.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.length(_only(F.col("text"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x["words"] > 0)["line"].alias("full"),
        once(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        once(_in_menu(F.col("lines")), good).alias("good"),
    )
    left = F.aggregate("good", F.lit(0), lambda n, x: n + x["words"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return steps.select(
        "row.*",
        F.struct(
            "n_words",
            "word_chars",
            "n_symbols",
            (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.col("n_words") - left <= MOST_WORDS_LOST * F.col("n_words"))).alias("kept"),
            F.array_join(F.col("good")["line"], "\n").alias("clean_text"),
        ).alias("rules"),
    )


def quality_rules(documents: DataFrame) -> DataFrame:
    """The figures and the verdict of :func:`clean_lines` for each document.

    Returns one row per input row: doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words, base_failed, kept and clean_text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return clean_lines(rows).select("doc_id", "rules.*")


def kept_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns, without their failing lines."""
    documents, named_back = set_aside(documents, {"rules"})
    judged = clean_lines(documents)
    # A plain filter would be pushed below the rules and work them out a second time.
    passing = F.explode(F.filter(F.array("rules"), lambda r: r["kept"])).alias("rules")
    kept = judged.select(*[F.col(f"`{c}`") for c in judged.columns if c != "rules"], passing)
    clean = kept.withColumn("text", F.col("rules.clean_text")).drop("rules")
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return named_back(clean.select(*documents.columns))


def quality_rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`quality_rules` of the whole ``documents`` table."""
    return quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
