"""Finding leaked credentials, with a random forest that removes false positives.

Long tokens with digits are candidates.  Most are harmless: card numbers, links,
addresses, file names.  The forest tells them apart by length, changes between kinds of
characters, known words inside, path marks and neighbouring words.  Candidates and features
are column expressions and the forest is Spark's own, so no Python touches a row.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SHORTEST = 16
# A name that a colon joins to its value, and the password in a link such as db://user:password@host.
NAMED_VALUE = r"(?<![A-Za-z0-9+/_.@:~-])([A-Za-z_][A-Za-z0-9_.-]*+):(?!/)"
LINK_PASSWORD = r"(://[^/@:]*+):([^/@]++)@"
CONTEXT_WORDS = 3

# Names that credentials are assigned to.
CREDENTIAL = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
# Words that harmless identifiers, links and file names are made of.
DICTIONARY = [
    "about", "admin", "album", "archive", "article", "backup", "blog", "build", "cache", "class", "client", "com", "commit",
    "config", "content", "data", "date", "default", "docs", "document", "download", "example", "file", "form", "group", "home",
    "html", "http", "https", "image", "index", "info", "item", "json", "lib", "license", "list", "local", "log", "mail", "main",
    "media", "model", "name", "net", "news", "number", "order", "org", "page", "photo", "post", "product", "profile", "public",
    "report", "request", "search", "server", "service", "session", "site", "source", "static", "system", "table", "test",
    "text", "time", "title", "update", "user", "value", "version", "video", "view", "web", "www", "year",
]
# Prefixes that issuers give their keys.
ISSUERS = ["AKIA", "ghp_", "glpat-", "sk_live_", "xoxb-"]
# Names that made-up findings stand under.
SECRET_NAMES = ["token", "api_key", "password", "client_secret", "AWS_SECRET_ACCESS_KEY", "auth", "DB_PASSWD", "Bearer"]
OTHER_NAMES = ["commit", "sha256", "id", "build", "etag", "order", "file", "version", "is", "of"]
FEATURES = ["length", "transitions", "distinct", "digits", "capitals", "coverage", "path_marks", "named", "assigned", "numbers_near"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Tokens that may be credentials: id, ``word_no``, ``value``, ``before`` and ``after`` (neighbouring words).

    NULL and empty texts have none; a word gives a row for each token of ``shortest`` characters
    or more that has a digit.  Shorter credentials, and those without a digit, are not found.
    Repeated rows give their candidates again.
    """
    # The next token of a word and what stands before it; \G keeps the search linear in long words.
    next_token = F.lit(rf"\G([\s\S]*?)([A-Za-z0-9+/_.@:~-]{{{shortest},}}=*)")
    word = F.regexp_replace(F.regexp_replace("x.w", LINK_PASSWORD, '$1,password="$2"@'), NAMED_VALUE, "$1=")
    words = docs.select(F.col(id_col).alias("id"), F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE).alias("words"))
    long = F.expr(f"filter(transform(words, (w, i) -> if(length(w) >= {shortest}, struct(i as i, w as w), null)), x -> x is not null)")
    found = words.select("id", "words", F.explode(long).alias("x")).select(
        "id", F.col("x.i").alias("word_no"), F.regexp_extract_all(word, next_token, F.lit(2)).alias("value"),
        F.expr(f"array_join(slice(words, greatest(x.i - {CONTEXT_WORDS - 1}, 1), least(x.i, {CONTEXT_WORDS})), ' ')").alias("before"),
        F.expr(f"array_join(slice(words, x.i + 2, {CONTEXT_WORDS}), ' ')").alias("after"),
        F.regexp_extract_all(word, next_token, F.lit(1)).alias("lead"))
    # A name and its value may stand in one word, as in key=value; a long name is the token before the value.
    tokens = F.arrays_zip("value", "lead", F.concat(F.array(F.lit("")), "value").alias("last"))
    found = found.select("id", "word_no", "before", "after", F.explode(tokens).alias("t")).where(F.col("t.value").rlike("[0-9]"))
    return found.select("id", "word_no", F.col("t.value").alias("value"),
                        F.concat_ws(" ", "before", F.concat("t.last", "t.lead")).alias("before"), "after")


def features(found: DataFrame) -> DataFrame:
    """Adds ``FEATURES``, all numbers, to candidates."""
    value, n = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / n

    kinds = F.regexp_extract_all(value, F.lit(r"([a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+)"), F.lit(1))
    return found.withColumns({
        "length": n.cast("double"), "transitions": (F.size(kinds) - 1) / n,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / n, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "coverage": share("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))), "path_marks": share("[/.:@~]"),
        "named": F.col("before").rlike(CREDENTIAL).cast("double"), "assigned": F.col("before").rlike(r"[=:]\s*[\"']?\s*$").cast("double"),
        "numbers_near": F.concat_ws(" ", "before", "after").rlike("[0-9]{4,}").cast("double"),
    })


def made_up_findings(spark: SparkSession, rows: int = 8_000, seed: int = 17) -> DataFrame:
    """Made-up findings to learn from: (value, before, after, label).

    What a value was made as decides its label, whatever it looks like.  Secrets are random strings under a credential's
    name, and keys with an issuer's prefix anywhere.  Harmless are equally random digests and ids under
    other names, and numbers, links, file names, addresses and times under any name.
    """
    def pick(purpose: str, options: list) -> Column:
        at = F.pmod(F.xxhash64("id", F.lit(f"{purpose} {seed}")), F.lit(len(options))) + 1
        return F.element_at(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), at.cast("int"))

    size = pick("size", [20, 32, 40, 64])
    hexes = F.sha2(F.concat_ws(" ", "id", F.lit(seed)), 512)
    mixed, digits = F.translate(F.base64(F.unhex(hexes)), "+/=", ""), F.translate(hexes, "abcdef", "012345")
    digest, number = F.substr(hexes, F.lit(1), size), F.substr(digits, F.lit(1), F.lit(16))
    one, two = pick("one", DICTIONARY), pick("two", DICTIONARY)
    random = pick("random", [digest, F.substr(mixed, F.lit(1), size)])
    key = F.concat(pick("issuer", ISSUERS), F.substr(mixed, F.lit(1), F.lit(30)))
    identifier = pick("identifier", [digest, F.regexp_replace(F.substr(hexes, F.lit(1), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")])
    plain = pick("plain", [
        number, F.concat(F.lit("https://www."), one, F.lit(".com/"), two, F.lit("/"), F.left(digits, F.lit(4))),
        F.concat(one, F.lit("_"), two, F.lit("-"), F.left(digits, F.lit(8)), F.lit(".tar")),
        F.concat(one, F.lit("."), two, F.left(digits, F.lit(2)), F.lit("@mail.example.org")),
        F.concat(F.lit("2024-05-17T10:20:30."), F.left(digits, F.lit(6))),
    ])
    secret_name, other_name = pick("secret name", SECRET_NAMES), pick("other name", OTHER_NAMES)
    made = pick("kind", [
        F.struct(secret_name.alias("name"), random.alias("value"), F.lit(1.0).alias("label")),
        F.struct(other_name.alias("name"), key.alias("value"), F.lit(1.0).alias("label")),
        F.struct(other_name.alias("name"), identifier.alias("value"), F.lit(0.0).alias("label")),
        F.struct(pick("any name", [secret_name, other_name]).alias("name"), plain.alias("value"), F.lit(0.0).alias("label")),
    ])
    near = pick("near", ["", "in 2024 ", "1234567 "])
    findings = spark.range(rows).select("id", made.alias("m"), near.alias("near"), pick("sign", [' = "', "=", ": ", ":", " "]).alias("sign"))
    texts = findings.select("id", "m.label", F.concat(F.lit("see the "), "near", "m.name", "sign", "m.value", F.lit('" and more')).alias("text"))
    return candidates(texts, "id").join(texts.select("id", "label"), "id").select("value", "before", "after", "label")


def score_secrets(found: DataFrame, labelled: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 6,
                  threshold: float = 0.5) -> DataFrame:
    """Score candidates with a forest trained on labelled findings.

    ``labelled`` has ``value``, ``before``, ``after`` and ``label`` (1 secret, 0 harmless); at most
    ``sample`` distinct findings, fixed by a hash, are used.  Adds ``score`` (0 to 1) and ``secret``.
    With labels of one class every candidate gets that class, without labels all are secrets.
    """
    lessons = labelled.where(F.col("label").isNotNull()).select("value", "before", "after", F.col("label").cast("double").alias("label")).distinct()
    lessons = features(lessons.orderBy(F.xxhash64("value", "before", "after"), "label").limit(sample)).select("label", *FEATURES).checkpoint()
    classes = [r["label"] for r in lessons.select("label").distinct().collect()]
    if len(classes) < 2:
        sure = F.lit(classes[0] if classes else 1.0)
        return found.withColumns({"score": sure, "secret": sure >= threshold})
    columns = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17, featuresCol="features", labelCol="label").fit(columns.transform(lessons))
    scored = forest.transform(columns.transform(features(found)))
    return scored.withColumn("score", vector_to_array("probability")[1]).withColumn("secret", F.col("score") >= threshold).select(
        *found.columns, "score", "secret")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates of all texts with their scores.

    ``labelled`` holds reviewed findings, as ``score_secrets`` takes them; without any, made-up ones teach the forest.
    """
    found = candidates(docs, id_col, text_col).checkpoint()
    out = score_secrets(found, made_up_findings(docs.sparkSession) if labelled is None else labelled)
    return out.withColumnRenamed("id", id_col)
