"""A predefined watchlist of coins, meme coins and stocks, with channel rules for real-world domains."""

from pyspark.sql import DataFrame, SparkSession

from moodgrid.schemas import ASSET_RULES_SCHEMA, CHANNEL_RULES_SCHEMA
from moodgrid.session import create_literal_df

# The post classifier's topic ids for each asset.
TOPIC_IDS = {
    "btc": ["366"],
    "eth": ["1143"],
    "xrp": ["3812", "2883"],
    "matic": ["2606"],
    "aave": ["17", "3942"],
    "ada": ["525"],
    "sol": ["3940"],
    "link": ["576"],
    "uni": ["3545"],
    "iotx": ["4098"],
    "akt": ["82"],
    "ape": ["156"],
    "skl": ["4205"],
    "btt": ["3983"],
    "avax": ["248"],
    "chia": ["3999"],
    "doge": ["1003", "1007"],
    "shib": ["4201"],
    "pepe": ["2500", "4164"],
    "floki": ["1248"],
    "bonk": ["1005", "430"],
    "algo": ["95"],
    "bac": ["4353"],
    "baba": ["98"],
    "goog": ["1391", "109"],
    "aapl": ["163"],
    "amzn": ["4383"],
    "ibm": ["1568", "1651"],
    "msft": ["4498"],
    "tsla": ["3504", "3369"],
    "nvda": ["2336"],
    "amd": ["51"],
    "2222": ["494"],
    "paxg": ["4161"],
}

# Keywords that also match a post to an asset. An asset that has no topic id yet is not extracted.
KEYWORDS = {
    "pepe": ["pepe", "pepecoin", "$pepe", "pepe token"],
    "wif": ["wif", "$wif", "wif token", "wif coin", "wif finance"],
    "bac": ["$bac", "bank of america", "bank of america stock", "bac stock"],
    "baba": ["$baba", "alibaba", "alibaba stock", "baba stock"],
    "goog": ["$goog", "google", "google stock", "goog stock"],
    "aapl": ["$aapl", "apple", "apple stock", "aapl stock"],
    "amzn": ["$amzn", "amazon", "amazon stock", "amzn stock"],
    "ibm": ["$ibm", "ibm", "ibm stock"],
    "msft": ["$msft", "microsoft", "microsoft stock", "msft stock"],
    "tsla": ["$tsla", "tesla", "tesla stock", "tsla stock"],
    "nvda": ["$nvda", "nvidia", "nvidia stock", "nvda stock"],
    "2222": [
        "2222.SR",
        "$2222",
        "$2222.sr",
        "aramco",
        "saudi aramco",
        "saudiaramco",
        "saudi arabian oil company",
        "saudi arabia oil",
        "saudi arabian",
    ],
}

# Asset classes; any asset not listed here is a coin.
MEME_COINS = ("doge", "shib", "pepe", "floki", "bonk", "wif")
STOCKS = (
    "bac",
    "baba",
    "goog",
    "aapl",
    "amzn",
    "ibm",
    "msft",
    "tsla",
    "nvda",
    "amd",
    "2222",
)

# Each asset's token name in the price table, if known.
TOKENS = {"shib": "shiba-inu"}

# Each channel's match column and accepted values, in output column order.
CHANNEL_MEMBERS = {
    "twitter": ("domain", "twitter.com"),
    "reddit": ("domain", "reddit.com"),
    "youtube": ("domain", "youtube.com"),
    "4chan": ("domain", "4channel.org"),
    "news": ("source_type", "news"),
    "financial": (
        "domain",
        """
        bloomberg.com cnbc.com reuters.com wsj.com ft.com investing.com marketwatch.com seekingalpha.com
        followin.io tradingview.com
        """,
    ),
    "crypto": (
        "domain",
        """
        bitcoinethereumnews.com cointelegraph.com cryptodaily.co.uk decrypt.co newsbtc.com bitcointalk.org
        bitcoinbazis.hu coinpedia.org cryptonews.com cryptoslate.com cryptopotato.com cryptovest.com
        cryptonewsz.com cryptobriefing.com ambcrypto.com cryptonews.exchange thecryptobasic.com bitpinas.com
        coinjournal.net polygon.com tronweekly.com nulltx.com coinworldstory.com coindoo.com usethebitcoin.com
        bitcoinik.com bitcoinist.com coincheckup.com jeuxvideo.com mastodon.social
        """,
    ),
}
WATCHLIST_CHANNELS = tuple(CHANNEL_MEMBERS)

# Hosts excluded from the crypto channel in legacy feature files.
LEGACY_MISSING_HOSTS = ("decrypt.co", "newsbtc.com")


def watchlist_asset_rules(spark: SparkSession) -> DataFrame:
    """Return the watchlist's asset rules: 34 tracked assets and one keyword-only asset."""
    asset_classes = dict.fromkeys(MEME_COINS, "meme") | dict.fromkeys(STOCKS, "stock")
    rows = [
        (
            asset,
            asset_classes.get(asset, "coin"),
            TOKENS.get(asset),
            TOPIC_IDS.get(asset),
            KEYWORDS.get(asset),
        )
        for asset in TOPIC_IDS | KEYWORDS
    ]
    return create_literal_df(spark, rows, ASSET_RULES_SCHEMA)


def watchlist_channel_rules(spark: SparkSession, legacy: bool = False) -> DataFrame:
    """Return the rules for ``WATCHLIST_CHANNELS``. With ``legacy``, exclude hosts missing from legacy feature files."""
    rows = [
        (channel, column, value)
        for channel, (column, values) in CHANNEL_MEMBERS.items()
        for value in values.split()
        if not (legacy and value in LEGACY_MISSING_HOSTS)
    ]
    return create_literal_df(spark, rows, CHANNEL_RULES_SCHEMA)
