"""A small labelled table of made-up URLs, built from words that hosts are named for.

Both kinds of word get the same company (prefixes, endings, subdomains and paths), so that
the word itself decides.
"""

from itertools import cycle

#: Gambling, adult content, advertising, pharmacy spam, link farms, piracy and fraud.
BLOCKED_WORDS = """
    adserver adult affiliate backlinks bets betting bingo bonus camgirls casino cashloans clickbait clicks cracked crackz
    dating doubler erotic escorts followers freespins gambling giveaway hookup jackpot keygen linkfarm lottery lotto nudes
    payday pharmacy pills poker popunder porn prizes replica roulette seoboost sexcams sexy slots spam steroids sweepstakes
    torrents tracker viagra warez xxx
""".split()
#: What other sites are about, in the languages that the pages are written in.
KEPT_WORDS = """
    academy airport archive astronomy atlas ayuntamiento bakery ballet biblioteca bibliothek biology bridge bulletin calendar
    castle chemistry choir cinema city climate coast college computing cooking council courier cuisine cycling design
    dictionary economy ecole education encyclopedia engineering escuela family farm festival fishing football forest forum
    gallery garden geography government guitar harbour health herald hiking history hospital journal kitchen kultur language
    law library literature magazine mairie maps market maths medicine meteo mountain musee museum music nature noticias ocean
    opera orchestra parliament philosophy photo physics poetry post press radio railway rathaus recipes research river
    schule science software sport station stories theatre times tourism travel universidad university verein village voyages
    weather wetter wiki wildlife world writers zeitung
""".split()
HOSTS = ("www.{}.example", "{}-online.example", "best-{}.example", "my{}.example", "{}24.example", "the{}site.example", "m.{}-club.example",
         "free-{}.example", "blog.{}.example", "{}world.example", "{}s.example", "top{}.example")
PATHS = ("/", "/en/12", "/fr/825.html", "/de/7/", "/es/301", "/article/9.html", "/index.html")
#: URLs for every word of each list; the shorter list gets more of them, so that both weigh alike.
URLS_PER_WORD = {"blocked": 10, "kept": 5}


def _urls(words: list[str], each: int) -> list[str]:
    named = (word for word in words for _ in range(each))
    return [f"https://{host.format(word)}{path}" for word, host, path in zip(named, cycle(HOSTS), cycle(PATHS))]


EXAMPLES = [(url, True) for url in _urls(BLOCKED_WORDS, URLS_PER_WORD["blocked"])] + [
    (url, False) for url in _urls(KEPT_WORDS, URLS_PER_WORD["kept"])]
