"""Secret scanning: candidate strings by pattern, false alarms removed by a random forest.

Candidates are long runs of letters, digits and key characters with at least one
digit, and whatever its form or place shows to be a credential: private key blocks,
web tokens, keys with a provider's prefix, bearer tokens, passwords in URLs and values
assigned to a password's name.  Most long runs are numbers, addresses or identifiers.
A random forest trained on labelled findings separates them by length, character
transitions, coverage by dictionary words, the path they stand in and the words next
to them.  The dictionary holds the words that the corpus itself repeats.

Everything runs as DataFrame expressions; texts are scanned where they lie.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecraft.llm.tables import stored

_KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# A whole block, or the lines that follow its head when the end is missing.
PRIVATE_KEY = (rf"-----BEGIN {_KEY_NAME}(?:(?:(?!-----)[\s\S])*+-----END {_KEY_NAME}"
               r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{32,}+)++)")
WEB_TOKEN = r"eyJ[\w-]{8,}+\.[\w-]*+\.[\w-]*+(?:\.[\w-]++\.[\w-]++)?"
PROVIDER_KEY = (r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_\w{30,}+|github_pat_\w{20,}+|glpat-[\w-]{20,}+|xox[a-z]-[\w-]{10,}+"
                r"|xapp-[\w-]{10,}+|[rs]k_(?:live|test)_\w{16,}+|whsec_[\w+/=]{16,}+|sk-(?=[a-zA-Z_-]*+[0-9])[\w-]{20,}+"
                r"|AIza[\w-]{35}|ya29\.[\w-]{20,}+|npm_\w{36}|pypi-[\w-]{16,}+|hf_[A-Za-z0-9]{30,}+|SG\.[\w-]{16,}+\.[\w-]{16,}+"
                r"|do[op]_v1_[0-9a-f]{64}|shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}|AGE-SECRET-KEY-1[0-9A-Z]{58})")
# Names go on for up to 255 characters, the most that common languages and file systems allow.
_ASSIGNED = r"\w{0,255}(?:\\?[\"'])?\s{0,4}(?:=>|:=|[=:])\s{0,4}"
_PASSWORD = r"(?i:passwd|password|passphrase|passcode|pwd)" + _ASSIGNED
_CREDENTIAL = r"(?i:api.?key|access.?key|credential|private.?key|secret|token)" + _ASSIGNED
_BEARER = r"(?i:bearer|authorization[\"']?\s{0,4}[=:]\s{0,4}[\"']?(?:basic|token))\s{1,4}"
# Quoted values end at their own kind of quote, others at a space, closing signs or the next setting.
_QUOTED = (r"(?:(?<=\\[\"'])[^\"'\\\r\n]++|(?<=(?<!\\)\")(?:[^\"\\\r\n]|\\.)++(?=\")|(?<=(?<!\\)')(?:[^'\\\r\n]|\\.)++(?='))")
_BARE = r"(?:(?![,;&][\w. -]{1,40}=)(?:[^\s\"'\\,;)}\]]|[\"'\\,;)}\]](?=[^\s\"'\\,;)}\]])))"
# The short look behind comes first: it spares most places the long one.
CANDIDATE = "|".join([
    PRIVATE_KEY,
    rf"(?<![A-Za-z0-9_-])(?:{WEB_TOKEN}|{PROVIDER_KEY})",
    rf"(?<=[\"'])(?<=[=:>]\s{{0,4}}\\?[\"'])(?<={_PASSWORD}\\?[\"']){_QUOTED}",
    rf"(?<=[=:>\s])(?<=[=:>]\s{{0,4}})(?<={_PASSWORD})(?![\"'\\\s=:>]){_BARE}{{4,}}+",
    rf"(?<=[\"'])(?<=[=:>]\s{{0,4}}\\?[\"'])(?<={_CREDENTIAL}\\?[\"'])(?=[^\s\"']{{12}})(?=[^\s\"'0-9]*+[0-9])[^\s\"'\\]++",
    rf"(?<=[=:>\s])(?<=[=:>]\s{{0,4}})(?<={_CREDENTIAL})(?![\"'\\\s=:>])(?=[^\s\"'0-9]*+[0-9]){_BARE}{{12,}}+",
    rf"(?<=\s)(?<=[rRcCnN]\s{{1,4}})(?<={_BEARER})[\w.~+/-]{{8,}}+=*+",
    r"(?<=:)(?<=://[^\s/:@]{0,99}:)[^\s/\"'<>]+(?=@)",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"])
# Characters of text kept on either side of a candidate.
CONTEXT = 48
# Labelled findings of each kind that the forest learns from, chosen by hash.
MAX_LABELLED = 2_000
# Occurrences that make a word part of the dictionary.
COMMON = 5
MASK = "[SECRET]"
FEATURES = ("length", "transitions", "distinct", "digits", "coverage", "hexadecimal", "test_path", "named", "assigned",
            "quoted", "harmless_name", "known_form", "key_or_token", "credential", "password", "bearer", "in_url", "stand_in", "prose")
# Parts of a value that can be words.
_WORD = "[A-Z]?[a-z]{3,}|[A-Z]{4,}"

SECRET_NAMES = r"(?i)(api.?key|access.?key|auth|bearer|credential|passwd|password|private.?key|pwd|secret|token)"
HARMLESS_NAMES = r"(?i)(checksum|commit|digest|example|hash|invoice|isbn|md5|order|phone|placeholder|sample|sha\d*|uuid)"
KNOWN_FORM = f"^(?:{PRIVATE_KEY}|{WEB_TOKEN}|{PROVIDER_KEY})"
# Stand-ins, and code that fetches a value instead of holding it.
NO_SECRET = (r"(?i)example|sample|placeholder|changeme|^(?:none|null|nil|true|false|str|string|undefined|required|optional)$"
             r"|^(?:\$[{(]|\{\{|<|%[(])|^[*x.]+$|^[a-z_][\w.]*[\[(]")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """doc_id, text_key, path, nth (from 0), value, before, after of every candidate in ``docs``.

    ``text_key`` is a hash of id and text: repeated rows give the same findings, and rows
    that share only an id keep theirs apart.  Null and empty texts have none.
    """
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.col(path).alias("path"), "text",
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values")).where(F.size("values") > 0)
    around = found.withColumn("gaps", F.split("text", CANDIDATE)).drop("text")
    # A name with digits can be a candidate itself, and still belongs to what stands before the next one.
    before = f"right(concat(if(nth > 0, values[greatest(nth - 1, 0)], ''), gaps[nth]), {CONTEXT})"
    return around.select("doc_id", "text_key", "path", "gaps", "values", F.posexplode("values").alias("nth", "value")).select(
        "doc_id", "text_key", "path", "nth", "value", F.expr(before).alias("before"),
        F.expr(f"left(gaps[nth + 1], {CONTEXT})").alias("after"))


def common_words(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The dictionary: ``word`` for each word in the findings' values that ``docs`` hold COMMON times or more."""
    wanted = findings.select(F.explode(F.regexp_extract_all("value", F.lit(_WORD), F.lit(0))).alias("word")).select(F.lower("word").alias("word"))
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    return stored(words.join(stored(wanted.distinct(), "words"), "word", "left_semi").groupBy("word").count().where(
        F.col("count") >= COMMON).select("word"), "words")


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``findings`` with the columns FEATURES, all doubles and never null."""
    length = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / length
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False))
    before = lambda pattern: flag(F.col("before"), pattern)
    near = F.regexp_extract("before", r"(\S*\s*\S*)$", 1)
    word = flag(F.col("value"), "^[A-Za-z]?[a-z]+$")
    values = {
        "length": length, "transitions": share(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / F.least(length, F.lit(64)),
        "digits": share("[0-9]"), "coverage": F.col("covered") / length, "hexadecimal": flag(F.col("value"), "^[0-9a-fA-F]+$"),
        "test_path": flag(F.col("path"), r"(?i)(test|example|sample|fixture|mock|doc)"), "named": flag(near, SECRET_NAMES),
        "assigned": before(r"[=:]\s*[\"']?$"), "quoted": before(r"[\"']$") & flag(F.col("after"), r"^[\"']"),
        "harmless_name": flag(near, HARMLESS_NAMES), "known_form": flag(F.col("value"), KNOWN_FORM),
        "key_or_token": flag(F.col("value"), f"^(?:{PRIVATE_KEY}|{WEB_TOKEN})"),
        "credential": before(SECRET_NAMES + r"\w*(?:\\?[\"'])?\s*(?:=>|:=|[=:])\s*(?:\\?[\"'])?$") & flag(F.col("value"), "[A-Za-z]"),
        "password": before(_PASSWORD + r"(?:\\?[\"'])?$"), "bearer": before(_BEARER + "$") & (~word | before("(?i)authorization")),
        "in_url": before(r"(?://|^)[^\s/:@]*:$") & flag(F.col("after"), "^@"), "stand_in": flag(F.col("value"), NO_SECRET),
        # "password: must have", "the bearer certificates": a word of a sentence.
        "prose": word & before(r"\s$") & flag(F.col("after"), r"^[,.]?[ \t]+[A-Za-z]")}
    found = findings.select("value", F.explode(F.regexp_extract_all("value", F.lit(_WORD), F.lit(0))).alias("word")).distinct()
    covered = found.select("value", F.lower("word").alias("word")).join(dictionary, "word").groupBy("value").agg(
        F.sum(F.length("word")).alias("covered"))
    return findings.join(covered, "value", "left").withColumns(
        {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in values.items()}).drop("covered")


def label_by_evidence(findings: DataFrame) -> DataFrame:
    """First labels for findings (with FEATURES) that nobody has reviewed yet, and the ``kind`` of evidence.

    Known forms, passwords in URLs, bearer tokens, whatever is assigned to a password's name,
    and values with letters assigned to another credential's name are taken for
    secrets; all others for false alarms.  Reviewed labels can take their place.
    """
    is_so = lambda name: F.col(name) > 0
    real = ~is_so("stand_in")
    kind = (F.when(is_so("key_or_token"), "key or token").when(is_so("in_url"), "url").when(is_so("known_form") & real, "known form")
            .when(is_so("bearer") & real, "bearer").when(is_so("password") & ~is_so("prose") & real, "password")
            .when(is_so("credential") & ~is_so("prose") & real, "credential"))
    harmless = F.when(is_so("prose"), "prose").when(is_so("stand_in"), "stand-in").otherwise("none")
    return findings.withColumn("label", kind.isNotNull().cast("double")).withColumn("kind", F.coalesce(kind, harmless))


def train_forest(labelled: DataFrame, seed: int = 3) -> PipelineModel | float:
    """A forest from labelled findings with FEATURES, ``label`` and ``kind``; null labels are left out.

    Every kind has the same weight, so that rare ones are learned too.  With labels of one
    sort only there is nothing to tell apart: the result is then that
    label, to be given to every finding (0 without any labels).
    """
    by_hash = Window.partitionBy("kind", "label").orderBy(F.xxhash64("value", "before"), "value", "before")
    sample = labelled.where("label is not null").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= MAX_LABELLED)
    sample = stored(sample.select("kind", "label", *FEATURES), "findings")
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return float(most or 0.0)
    weighted = sample.join(sample.groupBy("kind").agg((1000 / F.count("*")).alias("weight")), "kind")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=32, maxDepth=10, seed=seed, featureSubsetStrategy="0.5", bootstrap=False, weightCol="weight")
    return PipelineModel([assembler, forest.fit(assembler.transform(weighted))])


def score_findings(findings: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``findings`` with ``score``, the forest's probability of a secret, and ``is_secret``."""
    if isinstance(model, float):
        scored = findings.withColumn("score", F.lit(model))
    else:
        scored = (model.transform(findings).withColumn("score", vector_to_array("probability")[1])
                  .drop("features", "rawPrediction", "probability", "prediction"))
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with features, score and verdict.

    ``labelled`` holds reviewed findings (value, before, after, path, label); without it the
    forest learns from ``label_by_evidence``.  Either way the forest alone decides.
    """
    found = stored(find_candidates(docs, path), "findings")
    reviewed = None if labelled is None else labelled.select("value", "before", "after", "path", "label")
    dictionary = common_words(docs, found if reviewed is None else found.select("value").unionByName(reviewed.select("value")))
    findings = stored(with_features(found, dictionary), "findings")
    known = label_by_evidence(findings) if reviewed is None else with_features(reviewed, dictionary).withColumn("kind", F.col("label").cast("string"))
    return score_findings(findings, train_forest(known))


def mask_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by MASK and ``n_chars`` brought up to date; other rows stay as they are."""
    secret = findings.where("is_secret").groupBy("text_key").agg(F.collect_set("nth").alias("masked"))
    # The whole row travels as one value, so that its columns can have any name.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.struct(*docs.columns).alias("row")).join(
        secret, "text_key", "left")
    text = F.col("row.text")
    values = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
                         lambda v, i: F.when(F.array_contains("masked", i), F.lit(MASK)).otherwise(v))
    pairs = F.zip_with(F.split(text, CANDIDATE), values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    edited = F.when(F.col("masked").isNotNull(), F.array_join(pairs, "")).otherwise(text)
    rows = rows.withColumn("edited", edited)
    length = F.when(F.col("masked").isNotNull(), F.length("edited").cast("long")).otherwise(F.col("row")["n_chars"]
                                                                                          if "n_chars" in docs.columns else None)
    new = {"text": F.col("edited"), "n_chars": length}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
