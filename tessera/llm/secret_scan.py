"""Secrets in texts: fixed patterns, and random-looking strings told apart by Markov models.

Three patterns find assigned credentials, access key ids and long hexadecimal runs. Every
other long token is compared under two character Markov models, one of random strings and one
of ordinary identifiers; it is reported when its log-likelihood ratio is high enough. Both
models are bigram counts over labelled samples that do not come from the scanned texts, so a
string is judged alike however many secrets stand beside it.

Null text: no spans. A model without samples of one label scores everything 0 and adds
nothing. Repeated rows and ids are scanned one by one.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import let, match_spans, whole_text
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
MIN_LOG_RATIO = 12.0
SAMPLES = 4000  # of each label
#: Alphabets in which keys are written: base64 and its form for URLs, letters and digits, one case only, base32.
KEY_ALPHABETS = (ALPHABET[:64], ALPHABET[:62] + "_-", ALPHABET[:62], ALPHABET[:26] + ALPHABET[52:62], ALPHABET[26:62], ALPHABET[26:52] + "234567")
#: Words of which identifiers, paths and compounds are made, in the languages of most corpora.
NAME_WORDS = """
    access account action active add address admin after agent album alert align all amount and angle animation answer api app append apply archive area
    array article asset async attribute audio author auto back background balance bank bar base batch before begin between binary bit block blog body book
    border bottom box branch browser buffer build button byte cache calendar call camera cancel card category cell center change channel character chart
    check child choose city class clean clear click client clock close cloud cluster code collection color column command comment common company compare
    complete component compute condition config confirm connect constant contact container content context control convert cookie copy core corner count
    country create credit current cursor custom customer cycle daily dashboard data database date day debug decimal default delete delivery depth design
    detail device dialog different digital direction directory disable discount display distance division document domain double download draft draw drive
    driver drop duration dynamic edge edit editor education element email empty enable encode end engine english entry environment equal error event every
    example exchange execute exists expand expected export express extension external extract factory failure feature feed fetch field file filter final
    find first fixed flag float folder follow font footer force foreign form format forward found frame free friend from front full function future game
    gateway general generate get global good government graph green grid group growth handler hash head health height help hidden history home host hour
    html http icon identifier image import income index info information initial inner input insert install instance integer interface internal international
    invoice is item job join journal json jump keep kernel key keyboard kind knowledge label language large last layer layout leave left length letter level
    library license light limit line link list listener load local location lock log login long lookup loop machine mail main make manager manual map margin
    market master match matrix maximum media member memory menu merge message method minimum minute missing mobile mode model module money monitor month
    mouse move multiple music name native navigation network never new news next node normal note notification null number object observer offset old online
    open operation option order organization original other output overview owner package page panel paragraph parameter parent parse part password patch
    path pattern payment people percent performance period permission person phone photo picture pixel place platform player plugin point policy pool popup
    port position post power prefix present preview previous price primary print private process product profile program progress project property protocol
    provider public purchase push quality quantity query question queue quick random range rate ratio read ready really reason receive record recovery red
    reference refresh region register relation release remote remove rename render repeat replace report request required research reset resource response
    result return review right role root rotate round route row rule running safe sale same sample save scale schedule schema science scope score screen
    script scroll search season second section security select self send sequence serial series server service session set setting shadow shape share
    sheet shift shipping short should show side signal simple single size slice small social software solution some sort sound source space special speed
    split square stack staff standard start state static station status step stock stop storage store story stream street string structure student style
    subject submit success suffix summary super support surface switch symbol sync system table tag target task team technology template temporary test text
    that theme there thing this thread through throw ticket time timeout title token tool top total touch track traffic training transaction transfer
    transform translate travel tree trigger type under union unique unit university update upload url user using utility valid value variable vector
    vehicle vendor version vertical video view virtual visible volume wait wallet warning watch water weather week weight welcome what wheel when where
    which white widget width window winter with without word work worker world wrapper write year yellow yes you young zero zone
    aber alle arbeit auch bericht beispiel bild buch deutsch durch eine einer entwicklung erste fahrt frage gesellschaft gesetz haben haus heute jahr
    kinder land leben mensch nicht oder recht schaft schiff schule seite sicher sprache stadt strasse stunde teil ueber und unter verein versicherung
    verwaltung wasser welt werden wirtschaft wissen zeit zeitung zwischen apfel dampf einheit empfang freiheit geschwindigkeit herz herkunft impfung kampf
    knopf kopf krankheit leistung mehrheit netz nutzung pfad pferd pflanze pflege pflicht platz rechnung richtlinie satz schutz sicherheit topf umsatz
    alors apres avec beaucoup bien chaque comme dans depuis deux elle encore enfant entreprise est etre faire femme france gouvernement grand histoire homme
    jour leur mais meme monde notre nouveau nous ouvrage pays petit pour quand que question rapport rien sans semaine sous temps tous toujours travail vie ville
    ahora algunos antes aqui ayuda bueno cada casa ciudad como cuando desde donde ejemplo ella empresa entre escuela espanol esta fecha gobierno gracias
    hacer hasta historia hombre iglesia libro mejor mientras mucho mujer mundo nombre nuestro nuevo para pero persona porque primero pueblo puede quien
    siempre sobre tambien tiempo todos trabajo vida abajo amigo bajo caja dibujo hijo juego lejos mejorar objeto pagina tarjeta viaje
""".split()


def pattern_spans(text: Column) -> dict[str, Column]:
    """Spans of the fixed patterns by kind; matches that are too short are dropped whole."""
    long_enough = lambda spans, least: F.filter(spans, lambda s: s["end"] - s["start"] >= least)
    assigned = F.filter(match_spans(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)
    # A run of hexadecimal digits is matched whole either way; asking for 16 skips short ones sooner.
    return {"assign": assigned, "access": long_enough(match_spans(text, ACCESS), 18), "hex": match_spans(text, HEX[:-1] + "{16,}")}


def _codes(value: Column) -> Column:
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair from ``samples`` (value string, secret boolean).

    Only the pair counts reach the driver: at most two for each pair of the alphabet."""
    size = len(ALPHABET) + 1
    pairs = F.explode(let(_codes(F.col("value")), lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, F.lit(2), F.greatest(F.size(c) - 1, F.lit(0))),
        lambda a, b: a * size + b)))
    seen = {(r["secret"], r["pair"]): r["count"] for r in samples.select("secret", pairs.alias("pair")).groupBy("secret", "pair").count().collect()}
    if not all(any(label == side for label, _ in seen) for side in (True, False)):
        return [0.0] * (size * size)

    def log_chance(label: bool) -> list[float]:
        # A pair that was not seen counts as its second character does anywhere.
        rows = [[seen.get((label, a * size + b), 0) for b in range(size)] for a in range(size)]
        anywhere = [sum(column) + 0.5 for column in zip(*rows, strict=True)]
        chance = [n / sum(anywhere) for n in anywhere]
        return [math.log((n + 5 * c) / (sum(row) + 5)) for row in rows for n, c in zip(row, chance, strict=True)]
    return [r - o for r, o in zip(log_chance(True), log_chance(False), strict=True)]


def log_ratio(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string: positive when it looks random."""
    size = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in model)), ",").cast("array<double>")
    step = lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.when(acc["last"] < 0, 0.0).otherwise(
        F.get(table, acc["last"] * size + c))).alias("sum"))
    return F.aggregate(_codes(value), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda acc: acc["sum"])


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text`` column) as ``row`` without its text, its pattern spans, and
    ``tokens``: long tokens with a letter that no pattern span touches. Texts are read once."""
    keep = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    found = docs.select(keep, whole_text().alias("text"))
    found = found.select("row", *[c.alias(k) for k, c in pattern_spans(F.col("text")).items()], match_spans(F.col("text"), TOKEN).alias("tokens"))
    taken = F.concat("assign", "access", "hex")
    free = F.filter("tokens", lambda t: t["value"].rlike("[A-Za-z]") & ~F.exists(taken, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return cut_lineage(found.withColumn("tokens", free))


def labelled_samples(spark: SparkSession) -> DataFrame:
    """Training samples, the same in every run: random strings of the usual key alphabets as
    secrets, and words joined in the usual ways, some with numbers, as identifiers."""
    draw = random.Random(1)

    def name() -> str:
        words = draw.choices(NAME_WORDS, k=draw.randint(2, 5))
        style = draw.randrange(6)
        words = [w.upper() if style == 0 else w.title() if style == 1 or style == 2 and i else w for i, w in enumerate(words)]
        joined = ("_", "", "", "_", "-", "/")[style].join(words)
        return joined + draw.choice(("", "", "", f"_{draw.randint(0, 99)}", f"-{draw.randint(1990, 2040)}-{draw.randint(1, 12):02}", "=", "--", "__", str(draw.randint(0, 999))))
    secrets = ["".join(draw.choices(KEY_ALPHABETS[i % len(KEY_ALPHABETS)], k=draw.randint(16, 64))) for i in range(SAMPLES)]
    return spark.createDataFrame([(v, True) for v in secrets] + [(name(), False) for _ in range(SAMPLES)], "value string, secret boolean")


def find_secrets(scanned: DataFrame, model: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """The scan with ``random``: free tokens that look random, in place of ``tokens``."""
    random = F.filter("tokens", lambda t: log_ratio(t["value"], model) >= min_log_ratio)
    return scanned.withColumn("random", random).drop("tokens")


def span_list(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    tagged = lambda n, kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("kind"), s["end"].alias("end")))
    spans = F.sort_array(F.concat(*[tagged(n, kind) for n, kind in enumerate(kinds)]))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, digest of the pattern spans, and all spans."""
    scanned = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = find_secrets(scanned, train(labelled_samples(spark)))
    return found.select("row.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_list(KINDS[:3]), 256).alias("base_sha256"), span_list(KINDS).alias("spans"))
