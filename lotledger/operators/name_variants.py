"""Different spellings of one model name, which split its sales and stock figures.

Two names are one if they differ only in case, marks and spaces, or in words that are
misspellings. A misspelling is a rare word one edit away from a far more common one.
Words one edit apart both lack some letter, or have it replaced: leaving out
each letter in turn gives them a common rest. Joining on those rests finds all such
pairs without comparing every word with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators.sizing import sized_broadcast
from lotledger.sources.tables import State

#: How many times as common as its misspelling a word must be, and letters a word needs for an edit not to make it another one.
COMMONER, LETTERS = 20, 3


def _plain(value: Column) -> Column:
    """Letters and digits in lower case."""
    return F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]+", ""))


def misspellings(words: DataFrame) -> DataFrame:
    """Rare ``words`` (word, n) with the common word that each stands for (``word``, ``meant``).

    Words with digits are names of engines and versions, where one digit makes
    another model; they are never misspellings. Of several common words the most
    common counts, then the first in code-point order.
    """
    spelled = words.filter((F.length("word") >= LETTERS) & ~F.col("word").rlike(r"\p{N}"))
    places = F.sequence(F.lit(0), F.length("word"))  # leaving out the letter at 0 leaves the whole word
    rests = F.array_distinct(F.transform(places, lambda i: F.concat(
        F.substring("word", F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(F.col("word"), i + 1, F.length("word")))))
    rests = spelled.select("word", "n", F.explode(rests).alias("rest"))
    common = rests.select(F.col("word").alias("meant"), F.col("n").alias("times"), "rest")
    pairs = rests.join(common, "rest").filter(
        (F.col("times") >= F.col("n") * COMMONER) & (F.levenshtein("word", "meant") == 1)).select("word", "meant", "times").distinct()
    best = Window.partitionBy("word").orderBy(F.desc("times"), "meant")
    return pairs.withColumn("place", F.row_number().over(best)).filter("place = 1").select("word", "meant")


def model_name_variants(state: State) -> DataFrame:
    """Spellings of a model name besides its most common one.

    Models are named as in all reports: by the words after the brand, up to the fifth of the name.
    ``sold`` and ``on_sale`` count the cars listed under the variant, ``model_sold``
    and ``model_on_sale`` those under the common spelling.
    """
    names = state.listings.join(state.status.select("id", "is_sold"), "id").groupBy(
        text.brand_of(F.col("name")).alias("brand"), text.model_of(F.col("name")).alias("model")).agg(
        F.count_if("is_sold").alias("sold"), F.count_if(~F.col("is_sold")).alias("on_sale")).filter("brand is not null and model <> ''")
    words = names.select("brand", "model", (F.col("sold") + F.col("on_sale")).alias("cars"), F.posexplode(F.split("model", " ")).alias("place", "part"))
    words = words.withColumn("word", _plain(F.col("part")))
    wrong = sized_broadcast(misspellings(words.groupBy("word").agg(F.sum("cars").alias("n"))))
    meant = words.join(wrong, "word", "left").groupBy("brand", "model").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", F.coalesce("meant", "word").alias("word")))), lambda w: w["word"]), "").alias("key"))
    spellings = names.join(meant, ["brand", "model"])
    main = F.struct((F.col("sold") + F.col("on_sale")).alias("cars"), F.struct("model", "sold", "on_sale").alias("it"))
    chosen = spellings.groupBy("brand", "key").agg(F.max(main)["it"].alias("main"), F.count("*").alias("spellings")).filter("spellings > 1")
    return spellings.join(chosen, ["brand", "key"]).filter(F.col("model") != F.col("main.model")).select(
        "brand", F.col("main.model").alias("model"), F.col("model").alias("variant"), "sold", "on_sale",
        F.col("main.sold").alias("model_sold"), F.col("main.on_sale").alias("model_on_sale"))
