"""Which numbers belong to the same company, though people save it under differing names.

"Ltd Mika", "Mika Bank" and "Мика" share one telling word, while "ltd" and "bank" stand in names of all companies.
So each name is known by its rarest word that several numbers have, each number by the words that many of its
entries agree on, and two words mean the same company when several numbers go by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.functions.tags import ORG
from dialsense.functions.text import latin_letters
from dialsense.plans.classify import MIN_COMPANY_WEIGHT
from dialsense.plans.reports import company_directory
from dialsense.session import saved

#: A word in more than this share of all company names, and in more names than this, tells no company apart.
COMMON_SHARE, COMMON_NAMES = 0.005, 20
#: A number goes by a word that this share of its company entries has, and this many of them.
WORD_SHARE, WORD_ENTRIES = 0.25, 2
#: Numbers that must go by both words before these count as one company's.
SHARED_NUMBERS = 2


def telling_words(names: DataFrame) -> DataFrame:
    """(text, word): the rarest word of each name, in Latin letters, among those that can link numbers.

    Words of only one number, such as typing errors and notes, link nothing, and common words tell nothing apart.
    """
    texts = names.groupBy("text").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    words = texts.select("*", F.explode(F.array_distinct(F.split(latin_letters("text"), " "))).alias("word")).where("word <> ''")
    most = F.greatest(F.lit(COMMON_NAMES), COMMON_SHARE * F.lit(texts.count()))
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_texts"), F.min("low").alias("least"), F.max("high").alias("greatest"))
    linking = found.where((F.col("n_texts") <= most) & (F.col("least") < F.col("greatest"))).select("word", "n_texts")
    return words.join(linking, "word").groupBy("text").agg(F.min(F.struct("n_texts", "word")).alias("rarest")).select("text", "rarest.word")


def same_words(words: DataFrame, shared_numbers: int = SHARED_NUMBERS) -> DataFrame:
    """(word, root): for words that several numbers go by together, the least word that they lead to.

    ``words`` has (number, word), with at most ``1 / WORD_SHARE`` words a number, so pairs stay few.
    """
    other = words.select("number", F.col("word").alias("other"))
    pairs = words.join(other, "number").where("word <> other").groupBy("word", "other").agg(F.count(F.lit(1)).alias("n"))
    links = saved(pairs.where(F.col("n") >= shared_numbers).select("word", "other"), "same-words")
    roots = saved(links.select("word", F.col("word").alias("root")).distinct(), "word-roots")
    while True:
        near = links.join(roots.select(F.col("word").alias("other"), "root"), "other").groupBy("word").agg(F.min("root").alias("near"))
        lower = roots.join(near, "word").select("word", F.least("root", "near").alias("root"), F.col("root").alias("before"))
        # A root may have found a lower one itself, which halves the way to the end of long chains.
        ahead = lower.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        stepped = saved(lower.join(ahead, "root").select("word", F.col("ahead").alias("root"), "before"), "word-roots")
        roots = stepped.select("word", "root")
        if stepped.where("root <> before").isEmpty():
            return roots


def link_companies(labelled: DataFrame, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """(number, company_id, company_name, n_numbers) for each company number.

    ``labelled`` has (number, text, label, count). ``company_id`` is the company's least number and
    ``company_name`` the name that most entries of all its numbers have; ties go to the smallest text. A number
    whose entries agree on no telling word is a company of its own.
    """
    companies = company_directory(labelled, min_weight).select("number", "org_weight")
    names = labelled.where(F.col("label") == ORG).groupBy("number", "text").agg(F.sum("count").alias("n"))
    names = saved(names.join(companies, "number"), "company-names")
    words = names.join(telling_words(names), "text").groupBy("number", "org_weight", "word").agg(F.sum("n").alias("n"))
    words = saved(words.where((F.col("n") >= WORD_ENTRIES) & (F.col("n") >= WORD_SHARE * F.col("org_weight"))), "company-words")
    best = words.groupBy("number").agg(F.min(F.struct((-F.col("n")).alias("order"), "word")).alias("best")).select("number", "best.word")
    # Names hold no blank at the start, so a number on its own can't share its key with a word.
    key = F.coalesce("root", "word", F.concat(F.lit(" "), F.col("number").cast("string")))
    numbers = names.select("number").distinct().join(best, "number", "left").join(same_words(words.select("number", "word")), "word", "left")
    numbers = saved(numbers.select("number", key.alias("company")), "company-numbers")
    groups = numbers.groupBy("company").agg(F.min("number").alias("company_id"), F.count(F.lit(1)).alias("n_numbers"))
    weights = names.join(numbers, "number").groupBy("company", "text").agg(F.sum("n").alias("n"))
    called = weights.groupBy("company").agg(F.min(F.struct((-F.col("n")).alias("order"), "text")).alias("name"))
    known = groups.join(called, "company").select("company", "company_id", F.col("name.text").alias("company_name"), "n_numbers")
    return numbers.join(known, "company").select("number", "company_id", "company_name", "n_numbers")
