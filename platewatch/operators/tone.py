"""Praise and complaint in comments, learned from a few seed words.

Words that often stand side by side mostly share a tone ("courteous driver,
regards").  The tone of the seed words spreads over a graph of such neighbours,
and a comment is judged by the words it holds.  Words that stand next to anything
("on", "the") are no neighbours of any word in particular and carry no tone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.comments import words_of
from platewatch.plans.skew import join_per_key
from platewatch.session import materialize

# Polish words whose tone is plain.
PRAISE_WORDS = ("dzięki", "dziękuję", "pozdrawiam", "kulturalny", "uprzejmy", "brawo", "mistrzowskie", "pomógł")
COMPLAINT_WORDS = ("agresywny", "blokuje", "wymusił", "zajechał", "zakazie", "trąbił", "śmieci", "tarasuje", "czerwonym", "prąd")
# Words are neighbours if they stand together at least this often, and this many
# times as often as words strewn at random would.
LEAST_TOGETHER = 5
LEAST_LIFT = 8.0
# How far tone spreads, and the share that passes from one word to the next.
STEPS = 4
PASSED_ON = 0.7
# Weaker tones don't count.
LEAST_TONE = 0.1


def neighbours(comments: DataFrame) -> DataFrame:
    """``word, other, weight``: words that stand side by side, both ways, weighted by how telling that is."""
    pairs = comments.select(F.explode(F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("a"),
                                                   F.slice("words", F.lit(2), F.size("words") - 1).alias("b"))).alias("p"))
    counted = materialize(pairs.where("p.a != p.b").groupBy(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b"))
                          .agg(F.count("*").alias("n")))
    both = counted.select(F.col("a").alias("word"), F.col("b").alias("other"), "n").unionByName(
        counted.select(F.col("b").alias("word"), F.col("a").alias("other"), "n"))
    # ``total`` is a single row.
    total = counted.agg((2 * F.sum("n")).alias("total"))
    sizes = both.groupBy("word").agg(F.sum("n").alias("size"), F.count("*").alias("rows")).crossJoin(F.broadcast(total))
    telling = (join_per_key(both.where(F.col("n") >= LEAST_TOGETHER), sizes, ["word"], "rows").drop("rows")
               .withColumnRenamed("size", "word_size"))
    others = sizes.select(F.col("word").alias("other"), F.col("size").alias("other_size"), "rows")
    lift = F.col("n") * F.col("total") / (F.col("word_size") * F.col("other_size"))
    return (join_per_key(telling, others, ["other"], "rows").where(lift >= LEAST_LIFT)
            .select("word", "other", F.log(lift).alias("weight")))


def word_tones(comments: DataFrame, praise: tuple[str, ...] = PRAISE_WORDS,
               complaint: tuple[str, ...] = COMPLAINT_WORDS) -> DataFrame:
    """``word, tone``: from -1 (complaint) to 1 (praise), for words with a tone.

    In each step a word takes the weighted mean tone of its neighbours, weakened
    by ``PASSED_ON``; seed words keep theirs.
    """
    edges = materialize(neighbours(comments))
    totals = edges.groupBy("word").agg(F.sum("weight").alias("all"))
    seeds = comments.sparkSession.createDataFrame([(w, 1.0) for w in praise] + [(w, -1.0) for w in complaint], "word string, tone double")
    tones = seeds
    for _ in range(STEPS):
        passed = (edges.join(tones.withColumnRenamed("word", "other"), "other").groupBy("word")
                  .agg(F.sum(F.col("weight") * F.col("tone")).alias("sum")).join(totals, "word")
                  .select("word", (PASSED_ON * F.col("sum") / F.col("all")).alias("tone")))
        tones = materialize(passed.join(F.broadcast(seeds.select("word")), "word", "left_anti").unionByName(seeds))
    return tones.where(F.abs("tone") >= LEAST_TONE)


def comment_tone(reports: DataFrame, praise: tuple[str, ...] = PRAISE_WORDS,
                 complaint: tuple[str, ...] = COMPLAINT_WORDS) -> DataFrame:
    """``id, tone, praise, complaint`` for every report.

    ``praise`` and ``complaint`` add up the tones of the comment's words; ``tone``
    is ``praise``, ``complaint``, ``mixed`` if the lesser of the two sums is more
    than a third of the greater, or ``neutral`` without any such word or comment.
    """
    comments = materialize(reports.select("id", words_of("comment_text").alias("words")))
    spoken = comments.where(F.size("words") > 0)
    tones = materialize(word_tones(spoken, praise, complaint))
    words = spoken.select("id", F.explode("words").alias("word"))
    # The number of times a word is used tells which words need a join of their own.
    used = words.groupBy("word").agg(F.count("*").alias("n")).join(tones, "word")
    sums = (join_per_key(words, used, ["word"], "n").groupBy("id")
            .agg(F.sum(F.greatest("tone", F.lit(0.0))).alias("praise"), F.sum(F.greatest(-F.col("tone"), F.lit(0.0))).alias("complaint")))

    def named(praised: Column, blamed: Column) -> Column:
        return (F.when((praised == 0) & (blamed == 0), "neutral")
                .when(F.least(praised, blamed) * 3 > F.greatest(praised, blamed), "mixed")
                .when(praised > blamed, "praise").otherwise("complaint"))

    return (comments.select("id").join(sums, "id", "left").fillna(0.0, ["praise", "complaint"])
            .select("id", named(F.col("praise"), F.col("complaint")).alias("tone"), "praise", "complaint"))
