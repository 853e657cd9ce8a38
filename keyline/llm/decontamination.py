"""Benchmark decontamination with a positional inverted index over the training text.

For every window of a test item, the two words that are rarest in the corpus are looked up; the
postings (document, position) of those words are the only ones the job keeps.  A posting minus the
word's offset in the item says where the item would start in the document.  Where two words agree
on that, give or take some slack, the item is compared word by word, which yields exact phrases, and
with the slack, which yields windows whose words are all there but moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import keyed, of_row, packed, read, same_doc, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: every ASCII character that is neither a digit nor a letter.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pieces(text: Column) -> Column:
    """The words at positions 1 to n, between two empty strings at 0 and n + 1."""
    return F.split(F.concat(F.lit("."), text, F.lit(".")), GAP)


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, words) for every distinct item that has words, lower-cased."""
    pieces = _pieces(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER))
    return (
        items.select(F.col(id_col).cast("string").alias("item"), pieces.alias("pieces"))
        .select("item", F.slice("pieces", 2, F.size("pieces") - 2).alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )


def _anchors(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """(word, number, offset, alone): each window's two rarest terms, in every spelling the corpus has.

    ``alone``: the window is a single word.  Also (number, pairs): the offsets that belong together.
    """
    terms = saved(items.select(F.explode("words").alias("term")).distinct(), "test-terms")
    found = (
        docs.select(F.explode(_pieces(F.col("text"))).alias("word"))
        .join(terms.select(F.lower("term").alias("lowered")).distinct(), F.lower("word") == F.col("lowered"))
        .groupBy("word")
        .count()
    )
    spellings = saved(found.withColumn("term", F.translate("word", UPPER, LOWER)), "spellings")
    counts = spellings.groupBy("term").agg(F.sum("count").alias("postings"))
    places = (
        items.select("number", "words", F.posexplode("words").alias("offset", "term"))
        .join(counts, "term", "left")
        .select("number", "words", "offset", "term", F.coalesce("postings", F.lit(0)).alias("postings"))
        # The windows that a word lies in, by their first word.
        .withColumn(
            "first",
            F.explode(
                F.sequence(
                    F.greatest(F.lit(0), F.col("offset") - window + 1),
                    F.greatest(F.lit(0), F.least(F.col("offset"), F.size("words") - window)),
                )
            ),
        )
    )
    rarest = places.groupBy("number", "first").agg(F.array_sort(F.collect_list(F.struct("postings", "term", "offset"))).alias("terms"))
    # A window with a term that the corpus lacks can't occur.
    picks = saved(rarest.where("terms[0].postings > 0").select("number", F.slice("terms", 1, 2).alias("picks")).distinct(), "picks")
    chosen = picks.select("number", (F.size("picks") == 1).alias("alone"), F.explode("picks").alias("pick")).select("number", "pick.term", "pick.offset", "alone").distinct()
    anchors = chosen.join(spellings.select("word", "term"), "term").select("word", "number", "offset", "alone")
    return saved(anchors, "anchors"), picks.groupBy("number").agg(F.collect_set("picks.offset").alias("pairs"))


def _alignments(votes: DataFrame, pairs: DataFrame, slack: int) -> DataFrame:
    """(doc, text_key, number, shift): where an item may start, from ``votes`` with an ``offset`` each.

    Both anchors of a window have to lie within ``slack`` of their place.
    """
    key = ["doc", "text_key", "number"]
    places = votes.select(*key, "alone", "shift", "offset").distinct()
    # Most anchors have no other near them: they go before the starts around each are listed.
    around = Window.partitionBy(*key).orderBy("shift").rangeBetween(-2 * slack, 2 * slack)
    paired = places.withColumn("paired", F.min("offset").over(around) < F.max("offset").over(around)).where("alone OR paired")
    reach = F.when(F.col("alone"), 0).otherwise(slack)
    starts = paired.withColumn("shift", F.explode(F.sequence(F.col("shift") - reach, F.col("shift") + reach)))
    found = starts.groupBy(*key, "shift").agg(F.collect_set("offset").alias("offsets")).join(pairs, "number")
    return found.where(F.exists("pairs", lambda p: F.size(F.array_except(p, F.col("offsets"))) == 0)).select(*key, "shift")


def _verified(pieces: Column, window: int, slack: int) -> Column:
    """Per alignment of an item: the windows found, as (item, start, length, exact)."""
    length = f"least({window}, size(s.words))"
    # The word at each place of the window is among those within the slack of it.
    moved = f"""
        forall(sequence(0, {length} - 1), i -> array_contains(
            slice(doc, greatest(1, s.shift + w + i + 1 - {slack}), greatest(0, least(2 * {slack} + 1, s.shift + w + i + 1 + {slack}))),
            s.words[w + i]))
    """
    check = f"""
        transform(array({{pieces}}), doc -> flatten(transform(starts, s -> transform(
            filter(
                transform(
                    sequence(0, greatest(0, size(s.words) - {window})),
                    w -> named_struct('item', s.item, 'start', s.shift + w, 'length', {length},
                        'exact', s.shift + w >= 1 AND
                            slice(doc, greatest(1, s.shift + w + 1), {length})
                            = slice(s.words, w + 1, {window}),
                        'near', {moved})),
                found -> found.exact OR found.near),
            found -> found))))[0]
    """
    return F.expr(check.replace("{pieces}", pieces))


def matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """What each document shares with the test items.

    ``docs`` is :func:`~keyline.llm.tables.keyed`, ``items`` is from :func:`item_words`.  Returns one
    row per distinct document: (doc, text_key, rows, n_words, found), where ``rows`` counts its
    repeats and ``found`` lists (item, start, length, exact, near) with word positions from 1.
    An item shorter than the window is one window.  ``near``: all its words lie within ``slack``
    words of their place, counted from ``start``; a window may do so from several starts.
    """
    items = saved(items.withColumn("number", F.xxhash64("item", "words")), "items")
    anchors, pairs = _anchors(docs, items, window)
    marker = docs.sparkSession.createDataFrame([("",)], "word string")
    kept_words = saved(anchors.select("word").union(marker).distinct(), "kept-words")
    postings = saved(
        docs.select("doc", "text_key", F.posexplode(_pieces(F.col("text"))).alias("position", "word")).join(kept_words, "word"),
        "postings",
    )
    lengths = (
        postings.where("word = ''")
        .groupBy("doc", "text_key")
        .agg(F.sum(F.when(F.col("position") == 0, 1)).alias("rows"), (F.max("position") - 1).cast("long").alias("n_words"))
    )
    votes = postings.where("word <> ''").join(anchors, "word").withColumn("shift", F.col("position") - F.col("offset"))
    aligned = _alignments(votes, pairs, slack).join(items, "number")
    starts = saved(
        aligned.groupBy("doc", "text_key").agg(F.collect_list(F.struct("item", "words", "shift")).alias("starts")), "alignments"
    )
    # Few documents have an alignment: their keys alone sort out whose text has to move.
    aligned_docs = saved(starts.select(F.col("doc").alias("d"), F.col("text_key").alias("k")), "aligned-documents")
    texts = docs.join(aligned_docs, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left_semi")
    # One literal per text: the lambda's argument is computed once a row, however many alignments there are.
    pieces = f"split(concat('.', translate(text, '{UPPER}', '{LOWER}'), '.'), r'{GAP}')"
    found = (
        texts.join(starts.withColumnsRenamed({"doc": "d", "text_key": "k"}), F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
        .select("doc", "text_key", _verified(pieces, window, slack).alias("found"))
        .where(F.size("found") > 0)
        .dropDuplicates(["doc", "text_key"])
    )
    found = saved(found, "found")
    return lengths.join(found, same_doc(lengths, found), "left").select(
        lengths["doc"], lengths["text_key"], "rows", "n_words", F.coalesce("found", F.expr("cast(array() as array<struct<item:string,start:int,length:int,exact:boolean,near:boolean>>)")).alias("found")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no window of words with a test item."""
    rows = packed(docs)
    hit = matches(keyed(docs), item_words(items), window).where(F.exists("found", lambda x: x["exact"])).select("doc", "text_key")
    return rows.join(hit, of_row(rows, hit), "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in benchmark windows, and which items those are from."""
    result = matches(keyed(read(spark, base_dir, "documents")), item_words(read(spark, base_dir, "benchmark")))
    exact = F.filter("found", lambda x: x["exact"])
    hit = F.array_distinct(F.flatten(F.transform(exact, lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))
    names = F.array_sort(F.array_compact(F.array_distinct(F.transform(exact, lambda x: x["item"]))))
    near = F.array_except(F.array_distinct(F.transform("found", lambda x: x["item"])), names)
    return (
        result.withColumns({"hit": F.size(hit).cast("long"), "items": names, "near": near})
        .select(
            F.col("doc").alias("doc_id"),
            "n_words",
            F.col("hit").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("hit") > 0).alias("contaminated"),
            F.size("near").cast("long").alias("n_near_items"),
            F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"),
        )
        .drop("row")
    )
