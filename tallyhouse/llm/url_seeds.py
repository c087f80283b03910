"""Seed dataset of labelled URLs, for a corpus that has no URL labels yet.

The URLs are synthetic: each fills a shared template with words that are typical of its class.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

# Words that are typical of gambling, pharmacy, adult, advertising and link-farm sites.
BLOCKED_WORDS = (
    "casino poker bets betting slots jackpot lottery roulette blackjack gamble wager win bonus "
    "pills pharmacy viagra steroids cheap replica adult porn xxx escort "
    "ads adserver track tracker click popup spam farm backlinks payday warez keygen torrent"
).split()

# Words that are typical of reference, news and hobby sites.
ALLOWED_WORDS = (
    "library museum university science history weather news journal recipes garden travel health "
    "theatre mathematics physics research archive school wiki docs forum music nature language "
    "city energy thesis atlas poetry"
).split()

# Benign words that contain a blocked word as a substring.
HARD_NEGATIVE_WORDS = (
    "sherbets diabetes abetting timeslots winter darwin windows caterpillar spills adulthood "
    "roads threads downloads racetrack backtrack sidetrack farmers farmhouse torrential"
).split()

# Mirror the real web, where most sites are benign and have arbitrary names.
_SYNTHETIC_WORDS = [
    "".join(parts)
    for parts in product("bklmnrstvz", ("ano", "eli", "ori"), ("n", "sta", "ver"))
]

# All classes share the same templates, so that only the words distinguish them.
_URL_TEMPLATES = (
    "https://{0}-{1}.example.com/en/{2}",
    "http://www.{1}{0}.example.org/de/{2}.html",
    "https://blog.{0}.example.net/fr/{2}/",
    "https://m.{0}-{1}.example.org/es/{2}",
    "https://site{2}.example.com/{0}/{1}",
)


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Return about 900 rows of ``url`` and ``blocked``, roughly 20% of them blocked."""
    labelled_word_lists = (
        (BLOCKED_WORDS, True),
        (ALLOWED_WORDS, False),
        (HARD_NEGATIVE_WORDS, False),
        (_SYNTHETIC_WORDS, False),
    )
    lines = [
        f"{template.format(word, words[(i + j + 1) % len(words)], 37 * i + j)} {blocked}"
        for words, blocked in labelled_word_lists
        for (i, word), (j, template) in product(
            enumerate(words), enumerate(_URL_TEMPLATES)
        )
    ]
    lines_df = spark.range(1).select(
        explode(split(lit("\n".join(lines)), "\n")).alias("line")
    )
    fields = split("line", " ")
    return lines_df.select(
        fields[0].alias("url"), fields[1].cast("boolean").alias("blocked")
    )
