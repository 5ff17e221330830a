"""URL filters: many pattern rules, of which each URL tries only a few.

Every rule is filed under the rarest of its literal tokens, counted over the
URLs at hand.  A URL's own tokens fetch the rules filed under them, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import LOWER_ASCII, map_columns

#: Rules for sites: ``host/path`` covers the host, its subdomains and all paths that start so.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words and phrases that mark a host as unwanted, by category; words with an innocent use stand in phrases only.  In paths they stay free, as articles are about them too.
UNWANTED_HOSTS = {
    "betting": """
        baccarat bet bets betting blackjack bookie bookies bookmaker bookmakers casinos freebet freebets gamble gambling jackpot jackpots
        lotto onlinecasino onlinecasinos poker roulette slots slotmachine slotmachines sportsbet sportsbets sportsbetting sportsbook
        sportsbooks wager wagers wagering gluecksspiel spielautomaten sportwetten wetten apuestas paris-sportifs tragaperras
    """,
    "advertising and tracking": """
        adclick adclicks adnetwork ads adserver adservers adservice adserving adsystem adtech adtrack adtracker adtracking advert advertising
        adverts clickbait clicktrack clicktracker clicktracking doubleclick popunder popunders
        retargeting tracking-pixel web-beacon werbung publicidad publicite
        ad-banner ad-banners ad-tracker ad-trackers ad-tracking affiliate-ads banner-ads click-tracker click-tracking popup-ads user-tracking visitor-tracking
    """,
    "spam": """
        cialis diet-pills fake-watches free-followers free-money get-rich get-rich-quick link-farm linkfarm make-money-fast malware miracle-cure
        payday-loan payday-loans phishing replica-watches scam spam spammer spammers spamming viagra weight-loss-pills keygen keygens
        cracked-apps cracked-games cracked-software
    """,
    "adult": """
        adults-only camgirl camgirls camsex escort escorts erotic erotica erotik fetish hentai milf nsfw nude nudes porn
        porno pornos pornography sexcam sexcams sexchat sextube sexvideo sexvideos sexshop strippers striptease xrated x-rated
        adult-chat adult-dating adult-films adult-movies adult-video adult-videos adult-webcam adult-webcams hookup-dating
    """,
}
#: Hosts with such a word that serve another purpose.
WANTED_HOSTS = """
    anti-malware anti-phishing anti-scam anti-spam malware-analysis no-spam
    problem-gambling report-phishing responsible-gambling scam-alert stop-gambling stop-scam stop-spam
"""
#: Patterns for URLs without a site rule: ``^`` stands for an end or a character other than 0-9 and a-z, ``*`` for anything.
#: One that starts with ``//`` covers only hosts, at the start of any word.
PATTERNS = {
    **dict.fromkeys(("^casino^", "^casino-win^", "^cheap-pills^", "^xxx^", "^warez^"), "block"),
    **{f"//{w}^": "block" for words in UNWANTED_HOSTS.values() for w in words.split()},
    **{f"//{w}^": "allow" for w in WANTED_HOSTS.split()},
}

_TOKEN = re.compile(r"[0-9a-z]+")
_JUDGED = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])


def rule_expression(rule: str) -> str:
    """Regular expression of a rule, to be searched in host and path joined."""
    body = "".join({"^": r"(?:[^0-9a-z]|^|$)", "*": ".*"}.get(c, re.escape(c)) for c in rule.removeprefix("//"))
    if rule.startswith("//"):
        return rf"^(?:[^/]*[^0-9a-z/])?{body}"
    return body if rule[:1] in ("^", "*") else rf"^(?:[^/]*\.)?{body}"


def rule_tokens(rule: str) -> set[str]:
    """Tokens that every URL fitting the rule holds as whole tokens."""
    text = rule.translate({c: c + 32 for c in range(65, 91)})
    return {m[0] for m in _TOKEN.finditer(text) if text[m.start() - 1 : m.start()] != "*" and text[m.end() : m.end() + 1] not in ("", "*")}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    _, sign, rest = (url or "").partition("://")
    if not sign:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.encode().translate(LOWER_ASCII).decode(), path


def token_counts(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of ``tokens`` stands; one row per token reaches the driver."""
    known = pages.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    found = pages.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^0-9a-z]+"))).alias("token"))
    return {r["token"]: r["count"] for r in found.join(F.broadcast(known), "token").groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, site_rules: dict[str, str] | None = None, patterns: dict[str, str] | None = None, otherwise: str = "allow") -> DataFrame:
    """Verdict on every URL of ``pages`` (page_id, url).

    Of the site rules that fit, the longest decides (the first in alphabetical
    order among equally long ones) and is named in ``rule``.  Without one the
    longest fitting pattern decides, and without that ``otherwise``.  A missing
    URL, or one without ``://``, has an empty host and path.
    """
    site_rules = SITE_RULES if site_rules is None else site_rules
    patterns = PATTERNS if patterns is None else patterns
    # Site rules come first, longer ones before shorter ones: the first that fits decides.
    rules = [(r, v, True) for r, v in sorted(site_rules.items(), key=lambda x: (-len(x[0]), x[0]))]
    rules += [(r, v, False) for r, v in sorted(patterns.items(), key=lambda x: (-len(x[0]), x[0]))]
    tokens = [rule_tokens(r) for r, _, _ in rules]
    counts = token_counts(pages, set().union(*tokens)) if any(tokens) else {}
    filed: dict[str, list[int]] = {}
    for number, own in enumerate(tokens):
        filed.setdefault(min(own, key=lambda t: (counts.get(t, 0), t), default=""), []).append(number)

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        expressions = [re.compile(rule_expression(r), re.DOTALL) for r, _, _ in rules]

        def judge(url: bytes | None) -> tuple[str, str, str | None, str]:
            host, path = split_url(None if url is None else url.decode())
            place = host + path
            own = {"", *_TOKEN.findall(place.encode().translate(LOWER_ASCII).decode())}
            for number in sorted(n for t in own for n in filed.get(t, ())):
                if expressions[number].search(place):
                    rule, verdict, named = rules[number]
                    return host, path, rule if named else None, verdict
            return host, path, None, otherwise

        for page_ids, urls in slices:
            hosts, paths, found, verdicts = zip(*map(judge, urls), strict=True)
            yield {"page_id": page_ids, "host": hosts, "path": paths, "rule": found, "verdict": verdicts}

    return map_columns(pages.select(F.col("page_id").cast("long"), "url"), ["page_id", "url"], work, _JUDGED)
