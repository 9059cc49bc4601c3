"""URL filters: host rules first, then a learned judgement.

Logistic regression on hashed character n-grams of host and path, trained in
numpy from a small table of labelled URLs.  Each distinct URL of a batch is
judged once, numbers in paths left aside.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

BUCKETS = 1 << 15
#: Words of the sites to block, a line each for gambling, adult content, medicines, link spam, advertising, loans and piracy.
BLOCKED = """casino poker slots roulette jackpot blackjack bet bets betting bookmaker gambling lottery
adult porn sex xxx cams escorts nude hentai webcam fetish
pills pharmacy viagra cialis meds steroids diet-pills painkillers
spam backlinks linkfarm seo-links link-exchange content-farm article-spinner
ads adserver ad-banner popunder popups clicktracker tracking adclick affiliate
payday-loan fast-loans debt-relief forex-signals crypto-doubler get-rich
warez keygen cracked serials replica-watches fake-id"""
#: Words of ordinary sites, those that merely contain letters of the above included.
ALLOWED = """library museum university school college academy research science history geography physics biology
news times herald gazette journal tribune weather politics economy opinion magazine
recipes kitchen bakery garden flowers travel hotels railway airport maps camping
music cinema theatre books reader poetry painting photos gallery festival orchestra
health hospital clinic dentist nutrition council parliament courts charity church police
football cricket tennis cycling running athletics sailing chess
docs project guide forum makers wiki archive software database network support download
shop market furniture clothing crafts bank insurance post parcel energy water
alphabet tibet better sussex essex classics roads uploads trackside clicks-and-mortar pillow spare-parts slotcar
family company people community blog charter village region"""
#: Parts of names and paths that sites of both kinds share.
SHARED = "best free online top my the daily first 24 hub city cheap new live world club zone x win go".split()
HOSTING = "sites pages web cloud hosting".split()
PATHS = "/ /index.html /en/12 /de/7 /fr/31.html /es/article/5 /2020/05/item-9 /page/3 /about /a/b/c".split()


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty if there is none."""
    found = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) for this host or a parent domain whose
    path starts the URL's path; null if none fits."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, slash, start = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule).otherwise(fits)
    return fits


def plain(host: str, path: str) -> tuple[str, str]:
    """What is judged: the host without its top-level domain, and the path.
    All signs between words count as one, and so do all numbers."""
    return tuple("." + re.sub("[0-9]+", "0", re.sub("[-._/]+", ".", x)).strip(".") + "." for x in (host.rpartition(".")[0], path))


def grams(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct 3- to 5-grams of a plain host and path."""
    found = {kind + text[i:i + n] for kind, text in (("h", host), ("p", path)) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.array(sorted({zlib.crc32(x.encode()) % BUCKETS for x in found}), np.int64)


def train_urls(urls: list[tuple[str, str, bool]], rounds: int = 400) -> np.ndarray:
    """Weights (the last one is the constant) from (host, path, blocked) by
    gradient descent on the regularised log loss; both kinds weigh the same."""
    rows = [np.append(grams(*plain(host, path)), BUCKETS) for host, path, _ in urls]
    owner, at = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate(rows)
    scale = 1 / np.sqrt([len(x) for x in rows])
    truth, weights = np.array([x[2] for x in urls], float), np.zeros(BUCKETS + 1)
    share = np.where(truth > 0, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum()))
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-np.bincount(owner, weights[at]) * scale)) - truth) * share
        weights -= 20 * (np.bincount(at, (error * scale)[owner], BUCKETS + 1) + 0.00002 * weights)
    return weights


def labelled_urls() -> list[tuple[str, str, bool]]:
    """The labelled table: every word names sites of its own, alone and joined
    to shared parts on either side, under a domain of its own or a hosting
    service's, so that only the word tells the kinds apart."""
    found = []
    for words, blocked in ((BLOCKED.split(), True), (ALLOWED.split(), False)):
        for i, word in enumerate(words):
            before, after = SHARED[i % len(SHARED)], SHARED[(3 * i + 1) % len(SHARED)]
            hosting = HOSTING[i % len(HOSTING)]
            names = (word, f"{before}-{word}", f"{word}-{after}", f"{before}{word}", f"www.{word}{after}",
                     f"{word}-{before}.{hosting}", f"{after}-{word}.{hosting}")
            found += [(f"{name}.test", PATHS[(i + j) % len(PATHS)], blocked) for j, name in enumerate(names)]
    return found


def block_score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """Chance that a URL is of a kind to block.  An empty host and path have no n-grams and score 0."""
    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        known = {}

        def judged(host: str, path: str) -> float:
            if not host and not path:
                return 0.0
            text = plain(host, path)
            if text not in known:
                own = grams(*text)
                known[text] = 1 / (1 + np.exp(-(weights[own].sum() + weights[-1]) / np.sqrt(len(own) + 1)))
            return known[text]

        return pd.Series([judged(*x) for x in zip(hosts, paths)], dtype=float)
    return score(host, path)
