"""Quality rules for text: simple counts, and how far a document is from its language.

The reference of a language is taken from all documents that name it: the shares of character
classes, and the shares of its most frequent words. A document is compared with both by the
Jensen-Shannon distance, which runs from 0 (equal) to 1 (nothing in common). Short texts differ
from any reference by chance, so each comparison asks for a minimum length, and a language needs
enough text to serve as a reference; without a comparison a document is kept.

Everything is built-in DataFrame functions. References are a few numbers for each language;
Spark sends them to every task unless there are very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import stored

COMMON_WORDS = 20
TRACKED_WORDS = 10_000  # by the sketch that finds the frequent words of a language
MIN_LANGUAGE_WORDS = 1_000  # in all its documents, for a language to have a reference
MIN_CHARACTERS = 200  # to compare character classes
MIN_WORDS = 100  # to compare common words
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.31
WINDOW = 8  # words of a repeated passage
SPACE = r"[\\x20\\x09-\\x0D]"

# Each class counts characters that the classes before it left over; the last is what remains.
CLASSES = {"lower": "[a-z]+", "space": SPACE + "+", "upper": "[A-Z]+", "letter": r"\\p{L}+", "digit": "[0-9]+",
           "mark": r"""[.,;:!?\\x27"()-]+"""}
WORDS = rf"array_remove(split(text, r'{SPACE}+'), '')".replace(r"\\", "\\")


def _with_classes(df: DataFrame) -> DataFrame:
    """Adds ``classes``, the number of characters in each class, and ``rest``, those that are no
    ASCII lower-case letter or white space."""
    df, left = df.withColumn("_0", F.col("text")), []
    for i, pattern in enumerate(CLASSES.values()):
        df = df.withColumn(f"_{i + 1}", F.regexp_replace(f"_{i}", pattern.replace(r"\\", "\\"), ""))
        left.append(F.length(f"_{i}") - F.length(f"_{i + 1}"))
    counts = F.array(*left, F.length(f"_{len(CLASSES)}"))
    return df.withColumn("classes", counts).withColumnRenamed("_2", "rest").drop(
        *(f"_{i}" for i in range(len(CLASSES) + 1) if i != 2))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def references(documents: DataFrame) -> DataFrame:
    """(lang, class_shares, common, common_shares): one row for each language with enough text.

    ``common_shares`` follows the order of ``common`` and ends with the share of all other words.
    """
    docs = _texts(documents)
    sums = [F.sum(F.col("classes")[i]).cast("double") for i in range(len(CLASSES) + 1)]
    classes = _with_classes(docs).groupBy("lang").agg(F.array(*sums).alias("sums"))
    words = (
        docs.select("lang", F.explode(F.expr(WORDS)).alias("word")).groupBy("lang")
        .agg(F.count("*").alias("words"), F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    )
    rows = stored(words.join(classes, "lang").select(
        "lang", "words", F.expr("transform(sums, x -> x / aggregate(sums, 0D, (a, b) -> a + b))").alias("class_shares"),
        F.expr("transform(top, t -> t.item)").alias("common"),
        F.expr("transform(top, t -> t.count / words)").alias("shares")), "language-references")
    return rows.where(F.col("words") >= MIN_LANGUAGE_WORDS).select(
        "lang", "class_shares", "common",
        F.expr("concat(shares, array(greatest(0D, 1D - aggregate(shares, 0D, (a, b) -> a + b))))").alias("common_shares"))


def _distance(counts: str, shares: str) -> str:
    """SQL for the Jensen-Shannon distance of an array of counts from an array of shares."""
    total = f"aggregate({counts}, 0D, (a, b) -> a + b)"
    half = "if({0} > 0, {0} * log2(2 * {0} / ({0} + {1})), 0D)"
    terms = f"zip_with(transform({counts}, c -> c / {total}), {shares}, (p, q) -> {half.format('p', 'q')} + {half.format('q', 'p')})"
    return f"sqrt(greatest(0D, aggregate({terms}, 0D, (a, b) -> a + b) / 2))"


def quality(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``documents`` (doc_id, text, lang).

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, word_distance, kept). A distance is null where a text is too short or its
    language has no reference. A null text is empty and a null language is one of its own.
    """
    docs = _texts(documents).join(references(documents), "lang", "left")
    docs = _with_classes(docs).withColumn("words", F.expr(WORDS)).withColumn(
        "lines", F.expr(rf"filter(split(text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')"))
    docs = docs.select(
        "doc_id", "words", "classes", "class_shares", "common", "common_shares",
        F.expr("array_max(transform(common, w -> octet_length(w)))").alias("reach"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("rest") - F.length(F.regexp_replace("rest", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), "
               f"i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})))").alias("windows"))
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    docs = docs.withColumn("sorted", F.expr(
        "if(size(array_distinct(windows)) = size(windows), array(), "
        "array_sort(transform(windows, (h, i) -> struct(h, i))))"))
    docs = docs.withColumn("again", F.expr(
        "array_sort(transform(filter(sorted, (x, i) -> (i > 0 and get(sorted, i - 1).h = x.h) "
        "or get(sorted, i + 1).h <=> x.h), x -> x.i))"))
    docs = docs.withColumn("n_repeat_words", F.expr(
        f"aggregate(transform(again, (x, i) -> least({WINDOW}, coalesce(get(again, i + 1) - x, {WINDOW}))), 0L, "
        "(a, b) -> a + b)"))
    # Common words are short, so one pass leaves out most others before each is counted.
    docs = docs.withColumn("short", F.expr("filter(words, w -> octet_length(w) <= reach)"))
    docs = docs.withColumn("found", F.expr("transform(common, w -> size(short) - size(array_remove(short, w)))"))
    docs = docs.withColumn("found", F.expr("concat(found, array(size(words) - aggregate(found, 0, (a, b) -> a + b)))"))
    docs = docs.withColumns({
        "base_failed": F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"),
        "class_distance": F.expr(
            f"if(aggregate(classes, 0, (a, b) -> a + b) >= {MIN_CHARACTERS}, {_distance('classes', 'class_shares')}, null)"),
        "word_distance": F.expr(f"if(n_words >= {MIN_WORDS}, {_distance('found', 'common_shares')}, null)"),
    })
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "class_distance", "word_distance",
        (~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
         & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)).alias("kept"))
