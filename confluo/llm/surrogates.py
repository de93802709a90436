"""Replaces personal data and credentials by keyed surrogates of the same kind, with Spark functions only.

Found are e-mail addresses, IPv4 addresses, phone and card numbers, credentials behind a word like
``password=``, access keys, US social security numbers, street addresses, and names behind a title or
starting with a common given name.  A surrogate keeps what a reader
or parser relies on: an address stays an address, a number keeps its punctuation, country code and
valid check digit, a name keeps its title, gender and script.

* The same person or number gets the same surrogate in every document and spelling
  (coreference), as surrogates belong to canonical values.
* Different values get different surrogates, and none that occurs in the corpus: candidates are
  checked against both, and those that collide draw again until none is left.
* Surrogates depend on a secret key, so nobody without it can test a guess.
* Only the distinct values found are shuffled for this, however often one is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confluo.llm.columns import helper_columns
from confluo.session import checkpoint_root

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
#: Without country code or brackets, separators and a usual grouping tell a phone number from other numbers.
_NATIONAL = (r"(?=\d)(?<![\w+.-])(?:(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ ./-]\d{3,4}[ .-]?\d{3,4}|0\d(?:[ .-]\d\d){4})"
             r"(?![ .-]?\d)")
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,2}(?!\d)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|" + _NATIONAL)
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\d)"
#: A credential reaches to its closing quote, or to white space; the first look back is there for speed.
SECRET = (r"""(?<=[=: "'])(?<=(?i:password|passwd|token|secret|api_key)["']?[ ]{0,2}[=:][ ]{0,2}["']?)"""
          r"""(?:(?<=")[^"\n]+(?:(?<=\\)"[^"\n]*)*(?=")|(?<=')[^'\n]+(?=')|(?=\S*[\p{L}\p{N}])[^\s"']\S*(?<![.,;:)}\]"']))"""
          r"""|(?<!\w)AKIA[0-9A-Z]{12,}""")
#: Titles by gender; a name follows.
FEMALE, MALE = "Mrs|Ms|Miss|Madam|Frau|Mme|Señora|Sra|Госпожа|г-жа", "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин|г-н"
#: Common given names that are no other words; with a family name behind them they need no title.
WOMEN = ("Alice|Amanda|Amy|Anna|Anne|Barbara|Carmen|Carol|Catherine|Claire|Deborah|Elena|Elizabeth|Emily|Emma|Hannah|Ingrid|Isabel|"
         "Jane|Jennifer|Jessica|Julia|Karen|Laura|Linda|Lisa|Maria|María|Marie|Mary|Michelle|Monika|Nancy|Olga|Patricia|Rachel|"
         "Sabine|Sandra|Sarah|Sofia|Sophie|Susan|Ursula|Анна|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна")
MEN = ("Alexander|Andrew|Anthony|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|François|George|Hans|Henry|Ivan|James|Jean|"
       "John|José|Joseph|Juan|Jürgen|Kevin|Klaus|Luis|Matthew|Michael|Miguel|Nicholas|Paul|Peter|Pierre|Richard|Robert|Stephen|"
       "Steven|Thomas|Timothy|William|Wolfgang|Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Николай|Сергей")
NAME = (rf"(?<![\p{{L}}])(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}"
        rf"|(?=\p{{Lu}})(?<![\p{{L}}])(?:{WOMEN}|{MEN}) \p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})")
SSN = r"(?<![\w.+-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
ADDRESS = (r"(?<![\w.,-])[1-9]\d{0,4} (?:\p{Lu}\p{Ll}+ ){1,3}"
           r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square|Terrace|Way)(?!\p{L})")
FOUND = "|".join((SECRET, EMAIL, IPV4, SSN, PHONE, CARD, ADDRESS, NAME))  # a credential may hold what looks like another kind

#: Given names and syllables of family names, by gender and script.
GIVEN = {
    ("f", "latin"): "Alice Clara Emma Hannah Irene Julia Laura Maria Nora Paula Sofia Vera",
    ("m", "latin"): "Adam Bruno Daniel Felix Hugo Jonas Lukas Martin Oscar Paul Simon Victor",
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Софья Юлия",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман",
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ha ka ke la le lo ma me mo na ne ra re ro sa se ta te to va ve wa we",
    "cyrillic": "ба бе бо ва ве га да де до за зе ка ке ла ле ло ма ме мо на не но ра ре ро са се та те то фа хо",
}


_TITLED = rf"^(?:{FEMALE}|{MALE})\.? "


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _kind(value: Column) -> Column:
    kinds = {"email": EMAIL, "ipv4": IPV4, "ssn": SSN, "address": ADDRESS, "phone": PHONE, "card": CARD, "name": NAME}
    return F.coalesce(*(F.when(value.rlike(rf"^(?:{pattern})$"), kind) for kind, pattern in kinds.items()), F.lit("secret"))


def _canonical(kind: Column, value: Column) -> Column:
    """What two spellings of one thing share; a name carries its gender."""
    digits = _digits(value)
    gender = F.when(value.rlike(rf"^(?:(?:{FEMALE})\.?|{WOMEN}) "), "f").otherwise("m")
    return (F.when(kind == "email", F.lower(value)).when(kind.isin("card", "ssn"), digits)
            .when(kind == "address", F.regexp_replace(value, r" \S+$", ""))
            .when(kind == "phone", F.when(digits.rlike("^[1-9][0-9]{9}$"), F.concat(F.lit("1"), digits)).otherwise(digits))
            .when(kind == "name", F.concat(gender, F.when(value.rlike(_TITLED), F.regexp_replace(value, r"^\S+", ""))
                                           .otherwise(F.concat(F.lit(" "), value)))).otherwise(value))


def _same_shape(value: Column, noise: Column) -> Column:
    """Letters become other letters of their case and digits other digits; the rest stays."""
    is_hex = value.rlike("^[0-9a-f]+$|^[0-9A-F]+$")
    letters = F.translate(noise, "0123456789", "ghkmnprstw")
    size = F.length(noise)

    def swapped(c: Column, i: Column) -> Column:
        at = F.pmod(i, size) + 1
        return (F.when(is_hex, F.when(c.rlike("[A-Z]"), F.upper(F.substr(noise, at, F.lit(1))))
                       .otherwise(F.substr(noise, at, F.lit(1))))
                .when(c.rlike("[a-z]"), F.substr(letters, at, F.lit(1)))
                .when(c.rlike("[A-Z]"), F.upper(F.substr(letters, at, F.lit(1))))
                .when(c.rlike("[0-9]"), F.substr(F.translate(noise, "abcdef", "274953"), at, F.lit(1)))
                .when(c.rlike(r"[\p{L}\p{N}]"), F.substr(letters, at, F.lit(1))).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), swapped), "")


def _one_of(words: str, noise: Column, at: int) -> Column:
    """A word chosen by four hex digits of the noise."""
    options = words.split()
    number = F.conv(F.substring(noise, at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), F.pmod(number, F.lit(len(options))) + 1)


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The canonical surrogate of a canonical value."""
    def keyed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 512)

    noise = keyed(kind, value, F.lit(str(attempt)))
    digits = F.translate(noise, "abcdef", "274953")
    octets = [F.conv(F.substring(noise, 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    ipv4 = F.concat_ws(".", *((F.pmod(o, F.lit(n)) + 1).cast("string") for o, n in zip(octets, (223, 254, 254, 254))))
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host = F.conv(F.substring(keyed(F.lit("host"), domain), 1, 8), 16, 10)
    email = F.concat(_same_shape(local, noise), F.lit("@mail"), host, F.lit(f"{attempt or ''}.example.net"))
    head = F.when(value.rlike("^[17]"), 1).otherwise(2)  # country code
    phone = F.concat(F.substr(value, F.lit(1), head), F.translate(F.substring(digits, 1, 1), "01", "23"),
                     F.substr(digits, F.lit(2), F.length(value) - head - 1))
    body = F.concat(F.substring(value, 1, 1), F.substr(digits, F.lit(1), F.length(value) - 2))
    check = F.filter(F.array(*(F.lit(str(d)) for d in range(10))),
                     lambda d: F.call_function("luhn_check", F.concat(body, d)) == F.call_function("luhn_check", value))
    card = F.concat(body, F.element_at(check, F.pmod(octets[0], F.size(check)) + 1))
    # groups up to 49 behind a 9 were never given to anyone
    ssn = F.concat(F.lit("9"), F.substring(digits, 1, 2), F.translate(F.substring(digits, 3, 1), "56789", "01234"),
                   F.translate(F.substring(digits, 4, 1), "0", "1"), F.substring(digits, 5, 4))
    number = F.length(F.regexp_extract(value, r"^\d+", 0))
    address = F.concat(F.translate(F.substring(digits, 1, 1), "0", "1"), F.substr(digits, F.lit(2), number - 1), F.lit(" "),
                       F.initcap(F.concat(*(_one_of(SYLLABLES["latin"], noise, 4 * i + 9) for i in range(4)))))
    name = None
    for (gender, script), given in GIVEN.items():
        family = keyed(F.lit("family"), F.regexp_extract(value, r"(\S+)$", 1))
        family = F.initcap(F.concat(*(_one_of(SYLLABLES[script], family, 4 * i + 1) for i in range(4))))
        first = [_one_of(given, noise, 4 * i + 1) for i in range(1 + attempt)]
        full = F.when(value.rlike(r"^. \S+$"), F.concat(F.lit(" "), family)).otherwise(
            F.concat(F.lit(" "), F.concat_ws("-", *first), F.lit(" "), family))
        if attempt > 2:  # a family name alone took another one's surrogate
            full = F.concat(full, _one_of(SYLLABLES[script], noise, 61), _one_of(SYLLABLES[script], noise, 65))
        fits = value.startswith(gender) & (value.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"))
        name = F.when(fits, full) if name is None else name.when(fits, full)
    secret = F.when(value.rlike(r"[\p{L}\p{N}]"), _same_shape(value, noise)).otherwise(F.substring(noise, 1, 12))
    if attempt > 2:  # short credentials can use up all others of their shape
        secret = F.concat(secret, F.substring(noise, 65, 2 * attempt))
    return (F.when(kind == "email", email).when(kind == "ipv4", ipv4).when(kind == "phone", phone)
            .when(kind == "card", card).when(kind == "ssn", ssn).when(kind == "address", address)
            .when(kind == "name", name).otherwise(secret))


def _in_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format: its punctuation, its title, or its kind of street."""
    def digit(c: Column, i: Column) -> Column:
        behind = F.length(_digits(F.substr(mention, i + 2)))
        return F.when(c.rlike(r"\d"), F.substr(surrogate, F.length(surrogate) - behind, F.lit(1))).otherwise(c)

    return (F.when(kind.isin("phone", "card", "ssn"), F.array_join(F.transform(F.split(mention, ""), digit), ""))
            .when(kind == "address", F.concat_ws(" ", surrogate, F.regexp_extract(mention, r"(\S+)$", 1)))
            .when((kind == "name") & mention.rlike(_TITLED), F.concat(F.regexp_extract(mention, r"^(\S+)", 1), surrogate))
            .when(kind == "name", F.ltrim(surrogate)).otherwise(surrogate))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, canonical, surrogate`` for distinct ``kind, canonical``: all different, none among the values."""
    own = F.when(F.col("kind") == "name", F.expr("substring(canonical, 2)")).otherwise(F.col("canonical"))  # without the gender
    real = values.select(own.alias("surrogate")).distinct()
    given, waiting, attempt = None, values, 0
    while True:
        drawn = (waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("canonical"), key, attempt))
                 .join(real, "surrogate", "left_anti"))
        if given is not None:
            drawn = drawn.join(given.select("surrogate"), "surrogate", "left_anti")
        won = (drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "canonical")).alias("_v"))
               .select("_v.kind", "_v.canonical", "surrogate"))
        given = (won if given is None else given.unionByName(won)).checkpoint()
        waiting = waiting.join(given, ["kind", "canonical"], "left_anti").checkpoint()
        if waiting.isEmpty():
            return given
        attempt += 1


@helper_columns("_digest", "_of", "_written", "_found", "_parts")
def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in the texts, and ``n_replaced``, the number of places.

    A name is found behind a title, or where it starts with one of ``WOMEN`` or ``MEN``.  A phone number has one surrogate with and without the country code only where
    that is +1.  Null and empty texts stay, with 0.  Every row is kept, repeats are treated alike, and a
    column named ``n_replaced`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.unhex(F.md5(text))
    found = F.regexp_extract_all(F.col(text), F.lit(FOUND), F.lit(0))
    mentions = (docs.select(digest.alias("_of"), F.explode(F.array_distinct(found)).alias("mention"))
                .distinct().checkpoint())
    kind = _kind(F.col("mention"))
    distinct = (mentions.select("mention").distinct().withColumn("kind", kind)
                .withColumn("canonical", _canonical(F.col("kind"), F.col("mention"))))
    given = assign_surrogates(distinct.select("kind", "canonical").distinct(), key)
    written = distinct.join(given, ["kind", "canonical"]).select(
        "mention", _in_format(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("written"))
    of_text = (mentions.join(written, "mention").groupBy("_of")
               .agg(F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("_written")).checkpoint())  # a plain table can be joined to many copies of one text
    parts = F.split(F.col(text), FOUND, -1)
    swapped = F.concat(
        F.array_join(F.transform("_found", lambda m, i: F.concat(F.get("_parts", i), F.element_at("_written", m))), ""),
        F.element_at("_parts", -1))
    has = F.col("_written").isNotNull()
    return (docs.withColumn("_digest", digest).join(of_text, F.col("_digest") == F.col("_of"), "left")
            .withColumns({"_found": F.when(has, found), "_parts": F.when(has, parts)})
            .withColumns({text: F.when(has, swapped).otherwise(F.col(text)),
                          "n_replaced": F.when(has, F.size("_found")).otherwise(0).cast("long")})
            .drop("_digest", "_of", "_written", "_found", "_parts"))
