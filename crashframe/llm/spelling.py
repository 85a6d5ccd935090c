"""Groups of spelling variants: each word is led to the frequent word it is a slip of.

Words are near if one inserted, deleted or replaced character turns one into
the other.  All words together form a trie, and all reversed words another.
Cut at any place, a word is a pair of a prefix node and a suffix node.  If the
suffix begins one character later, the pair stands for the word with that
character skipped: words that differ only there share the pair, and so does the
word that lacks it.  A join on pairs of numbers thus finds exactly the near words.

A node's number is a hash of the characters on its way from the root, so no
table of nodes has to be built or looked up; comparing the words at last removes
pairs whose numbers are equal by chance.  A pair is shared by no more words than
there are letters to put in its gap, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.tables import stored

WORD = "([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent as a variant its form has to be.
MIN_RATIO = 10


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters, A to Z lower-cased; a null text has none."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower()), F.lit(WORD), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """Of distinct words with their count ``n``: those with near words, how many, and the most frequent one."""
    length = F.char_length("word")

    def pair(place: Column, suffix: Column, whole: bool, inserted: Column) -> Column:
        return F.struct(F.xxhash64(F.substring("word", F.lit(1), place)).alias("before"),
                        F.xxhash64(F.reverse(F.substring("word", suffix + 1, length))).alias("after"),
                        F.lit(whole).alias("whole"), inserted.alias("inserted"))

    def first_of_equals(place: Column) -> Column:
        """In "letter" either t may be the inserted one; only the first counts."""
        return (place == 0) | (F.substring("word", place + 1, F.lit(1)) != F.substring("word", place, F.lit(1)))

    pairs = F.concat(F.transform(F.sequence(F.lit(0), length), lambda i: pair(i, i, True, F.lit(False))),
                     F.transform(F.sequence(F.lit(0), length - 1), lambda i: pair(i, i + 1, False, first_of_equals(i))))
    dictionary = (words.select("word", "n", F.explode(pairs).alias("pair"))
                  .groupBy("pair.before", "pair.after")
                  .agg(F.collect_list(F.struct("word", "n", "pair.whole", "pair.inserted")).alias("members"))
                  .where(F.size("members") > 1))

    def others(member: Column) -> Column:
        replaced = lambda o: ~member["whole"] & ~o["whole"]
        grown = lambda o: (member["whole"] & o["inserted"]) | (o["whole"] & member["inserted"])
        return F.filter("members", lambda o: (o["word"] != member["word"]) & (replaced(o) | grown(o))
                        & (F.levenshtein(o["word"], member["word"]) == 1))

    found = dictionary.select("members", F.explode("members").alias("member")).select(
        F.col("member.word").alias("word"), others(F.col("member")).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda o: F.struct((-o["n"]).alias("below"), o["word"].alias("word"))))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def group_spellings(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    min_ratio: int = MIN_RATIO) -> DataFrame:
    """Forms and roots of all words, given one row with ``word`` for every occurrence.

    Words with fewer than ``min_length`` characters or ``min_count`` occurrences
    are left out.  A word's ``form`` is its most frequent near word (of equals
    the first in code-point order) if that is ``min_ratio`` times as frequent,
    else null.  ``root`` is where the forms lead, the word itself without one.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (its near words) and
    ``form_n``.  Null words are left out, other columns ignored, and an empty
    table has no words.
    """
    words = stored(occurrences.where(F.char_length("word") >= min_length).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    form = F.when(-F.col("best.below") >= F.col("n") * min_ratio, F.col("best"))
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"))
    near = stored(near.select("word", "n", "n_near", F.col("form.word").alias("form"), (-F.col("form.below")).alias("form_n")), "near-words")
    return near.join(roots_of(near.where(F.col("form").isNotNull()).select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots_of(forms: DataFrame) -> DataFrame:
    """Where the chain of forms that begins at ``word`` ends.

    Each pass doubles the steps taken.  Every form is several times as frequent
    as its word, so chains are short and never closed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
