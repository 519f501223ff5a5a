"""Replace personal data by keyed surrogates of the same type and format.

Found are e-mail and IPv4 addresses, telephone, card, bank account and social
security numbers, access tokens, and names: those that follow a title or a common
given name, and any two capitalised words beside a verb that only people do. Words
that begin sentences or name places are no family names.
Where a text names a family so, its bare mentions anywhere in that text are replaced too.
The same entity gets the same surrogate wherever and however it is written, so
references stay intact; different entities get different surrogates, and none
gets a value that really occurs. Without the key nobody can tell which entity a
surrogate stands for.

Surrogates are drawn once for each distinct entity. Those that collide are
drawn again from a larger space (longer family names, more digits), so the loop
ends with unique surrogates however many entities there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.settings import checkpoint

#: Titles, and given names by gender and script; surrogate given names come from the same row.
TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra|господин|госпожа|г-н|г-жа"
GIVEN = [
    """James John Robert Michael William David Thomas Peter Paul Hans Klaus Jürgen Pierre Jean Luc José Juan Carlos Richard Joseph Charles Christopher Daniel
    Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan
    Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Henry Adam Douglas Nathan
    Zachary Kyle Walter Ethan Jeremy Harold Keith Christian Roger Noah Gerald Terry Sean Arthur Austin Carl Lawrence Dylan Jesse Bryan Joe Albert Bruce
    Gabriel Logan Alan Ralph Eugene Russell Philip Harry Oliver Simon Martin Stefan Wolfgang Andreas Matthias Jens Uwe Bernd Heinz Günter Helmut Dieter
    Manfred Gerhard Werner Horst Karl Otto Felix Lukas Jonas Jan François Jacques Michel Philippe Alain Nicolas Laurent Olivier Antoine Louis Henri Marcel
    Luis Miguel Javier Antonio Manuel Francisco Pedro Jorge Diego Fernando Rafael Alejandro Pablo Sergio Marco Giovanni Giuseppe Mario Luca Mohammed Ahmed
    Ali Omar""".split(),
    """Mary Patricia Jennifer Linda Elizabeth Susan Sarah Anna Julia Ursula Monika Petra Marie Sophie Claire María Carmen Lucía Barbara Jessica Karen Lisa
    Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Laura Cynthia Dorothy Amy
    Kathleen Angela Shirley Emma Brenda Pamela Nicole Samantha Katherine Christine Debra Rachel Carolyn Janet Maria Olivia Heather Helen Catherine Diane
    Julie Victoria Joyce Lauren Kelly Christina Ruth Joan Virginia Judith Evelyn Hannah Andrea Megan Cheryl Jacqueline Madison Teresa Abigail Sophia
    Martha Sara Gloria Janice Kathryn Ann Anne Isabella Judy Charlotte Alice Lucy Jane Sabine Renate Helga Karin Brigitte Ingrid Erika Christa Gisela
    Grace Susanne Claudia Birgit Heike Katrin Anja Lena Leonie Nathalie Isabelle Sylvie Françoise Monique Camille Juliette Chloé Ana Isabel Pilar Rosa Elena
    Marta Paula Sofía Giulia Francesca Chiara Fatima Aisha""".split(),
    """Иван Сергей Алексей Дмитрий Николай Михаил Андрей Павел Александр Владимир Виктор Юрий Олег Игорь Евгений Антон Максим Артём Роман Денис Кирилл Борис
    Пётр Василий Константин Григорий Анатолий Валерий Вячеслав Станислав""".split(),
    """Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Марина Надежда Валентина Оксана Дарья Ксения Виктория
    Александра Полина Алина Евгения Лариса Тамара Нина Вера Софья Алла""".split(),
    """Wei Ming Jun Hao Lei Hiroshi Kenji Takashi Haruto Satoshi Raj Arjun Ravi Amit Sanjay Vijay Rahul Anil Suresh Ramesh Deepak Rajesh Vikram Rohan Nikhil
    Krishna Imran Hassan Hussein Yusuf Ibrahim Khalid Mustafa Tariq Chinedu Kwame Kofi Emeka Tunde""".split(),
    """Priya Ananya Lakshmi Sunita Anjali Pooja Kavita Neha Deepika Shreya Meera Asha Mei Ling Xiu Yan Yuki Sakura Akiko Yoko Keiko Naoko Zainab Khadija
    Maryam Layla Amina Noor Ngozi Chioma Adaeze Ama Abena""".split(),
]
#: Initials of further given names, by script.
INITIALS = [[f"{c}." for c in letters] for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")]
#: Syllables of surrogate family names, by script.
LATIN = "bar den fel gor han kel lim mar nor pas rin sol tam ver wal zan".split()
CYRILLIC = "бар ден фел гор хан кел лим мар нор пас рин сол там вер вал зан".split()
#: Letters that stand for those of e-mail addresses and tokens, by what they replace; any other letter becomes one of a-z.
ALPHABETS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    r"\p{IsLatin}": "àáâäçèéêëíîïñóôöùúûü",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHan}": "安白成大方高光国海和华江金林明南平青山石天文新星阳永玉云中",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशसह",
    r"\p{IsThai}": "กขคงจชซดตถทธนบปผพฟมยรลวสห",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Redraws of a number that keep its length; later ones add digits.
SAME_LENGTH = 8

def _one_of_words(words: list[str]) -> str:
    """Pattern of any of the words, grouped by first letter, so that most places fail at once."""
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in words if w[0] == first)})" for first in sorted({w[0] for w in words}))


#: Capitalised words that are no family names: those that begin sentences, and those that follow the names of places.
ORDINARY = """A An And Are As At But By Can Did Do Does For From Had Has Have He Her His How I If In Is It Its My No Not Of On Or Our She So That The Their Then
    There These They This Those To Was We Were What When Where Which While Who Why Will With You Your
    Das Dem Den Der Des Die Ein Eine Er Es Ich Im Ist Mit Sie Und Von Wir Zu Zum Zur
    Au Aux Ce Cette Dans Du Elle En Est Et Il Ils Je La Le Les Mais Nous Ou Pour Sur Un Une Vous
    Con Del El Ella Ellos Es Esta Este Las Los Para Pero Por Que Se Su Una Y Yo
    Airport Avenue Bay Beach Bridge California Carolina Castle Church City College County Dakota District Falls Florida Georgia High Hill Hospital Hotel
    Island Islands Lake Lane Mountain Mountains Museum North Park Place Port River Road School South Square State States Station Street Texas Tower
    University Valley Village West East""".split()
FIRST = _one_of_words(sum(GIVEN, []))
#: A family name, without a possessive ending.
FAMILY = rf"(?!(?:{_one_of_words(sorted(set(ORDINARY)))})(?!\p{{L}}))\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{L}})(?!s(?!\p{{L}})))+"
#: What people do, and what is done to them.
DOES, DONE = "says|said|told|wrote|writes|asked|asks|met|meets|thinks|thought|replied|explained|married|argued|sagte|schrieb|dit|écrit|dijo|escribió", "met|told|asked|married|thanked|hired|named"
BARE = rf"(?<!\p{{L}}){FAMILY}"

#: Patterns by type, in the order in which they are tried at each place.
TYPES = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|(?:sk|pk|gh[opsu]|xox[abp])[-_][\w-]{16,})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\p{L}\p{N}])(?<!\d[.,])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])(?![.,]\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": (r"(?<![\p{L}\p{N}+])(?<!\d[.,])(?:\+\d(?:[ .()-]{0,2}\d){7,14}|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
              r"|(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3} \d{3} )\d{4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\p{L}\p{N}])(?![.,]\d)"),
    "name": (rf"(?<!\p{{L}})(?:(?:(?:{TITLES})\.? (?:(?:{FIRST}) )*|(?:(?:{FIRST}) )+)(?:\p{{Lu}}\. )*{FAMILY}"
             rf"|{FAMILY} (?:\p{{Lu}}\. )*{FAMILY}(?= (?:{DOES})(?!\p{{L}}))|(?<=(?<!\p{{L}})(?:{DONE}) ){FAMILY} (?:\p{{Lu}}\. )*{FAMILY})"),
}
PATTERN = "|".join(TYPES.values())
NUMBERS = ("card", "ssn", "phone")


def _entity_type(surface: Column) -> Column:
    return F.coalesce(*[F.when(surface.rlike(f"^(?:{p})$"), F.lit(t)) for t, p in TYPES.items()], F.lit("name"))


def _normal(kind: Column, surface: Column) -> Column:
    """What all spellings of an entity share: the digits of a number, the family name of a person, else lower case."""
    return (F.when(kind.isin(*NUMBERS), F.regexp_replace(surface, r"\D", ""))
            .when(kind == "name", F.lower(F.regexp_extract(surface, r"[^ ]+$", 0)))
            .when(kind == "iban", F.lower(F.replace(surface, F.lit(" ")))).otherwise(F.lower(surface)))


def _luhn_rest(digits: Column) -> Column:
    """Sum, modulo 10, of a number's digits when every second one from the right is doubled (0 for valid card numbers)."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10


def _draw(key: str, kind: Column, normal: Column, attempt: Column) -> Column:
    """Surrogate of the normal form, from a keyed hash."""
    digest = F.sha2(F.concat_ws("\n", F.sha2(F.lit(key), 256), kind, attempt.cast("string"), normal), 512)

    def pick(i: Column | int, count: int) -> Column:
        return F.conv(F.substring(digest, F.lit(i) * 3 % 123 + 1, F.lit(5)), 16, 10).cast("int") % count

    def one_of(letters: str | list[str], i: Column | int) -> Column:
        return F.get(F.array(*map(F.lit, letters)), pick(i, len(letters)))

    chars = F.split(normal, "")
    digits = F.transform(chars, lambda c, i: F.when(i == 0, c.cast("int")).otherwise(pick(i, 10)))
    check = (10 - _luhn_rest(F.concat(F.slice(digits, F.lit(1), F.size(digits) - 1), F.array(F.lit(0))))) % 10
    valid = _luhn_rest(F.transform(chars, lambda c: c.cast("int"))) == 0
    card = F.when(valid, F.concat(F.slice(digits, F.lit(1), F.size(digits) - 1), F.array(check))).otherwise(digits)

    def letter(c: Column, i: Column) -> Column:
        drawn = reduce(lambda rest, own: F.when(c.rlike(own[0]), one_of(own[1], i)).otherwise(rest), reversed(ALPHABETS.items()), c)
        return F.when(c.rlike(r"\p{N}"), pick(i, 10).cast("string")).when(c.rlike("[a-f]") & (kind == "token"), one_of("abcdef", i)).otherwise(drawn)

    stem = F.length(F.regexp_extract(normal, r"\.\p{L}+$", 0))
    written = F.array_join(F.transform(chars, lambda c, i: F.when(((kind == "email") & (i >= F.length(normal) - stem)) | ((kind == "iban") & (i < 2)), c).otherwise(letter(c, i))), "")
    syllables = [F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: one_of(s, i)), "") for s in (LATIN, CYRILLIC)]
    more = F.translate(F.reverse(digest), "abcdef", "012345")
    number = F.array_join(F.when(kind == "card", card).otherwise(digits).cast("array<string>"), "")
    return (F.when(kind.isin(*NUMBERS), F.concat(number, F.left(more, attempt - SAME_LENGTH)))
            .when(kind == "ip", F.concat_ws(".", *[(pick(i, 254) + 1).cast("string") for i in range(4)]))
            .when(kind == "name", F.when(normal.rlike(r"\p{IsCyrillic}"), syllables[1]).otherwise(syllables[0]))
            .when(kind == "email", F.concat(F.left(more, attempt), written)).when(kind == "token", F.concat(written, F.left(more, attempt))).otherwise(written))


def _write(key: str, kind: Column, surface: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of one surface form: its separators, its upper case, its title and gender."""
    # What a surrogate is longer than the real value stands first in an e-mail address, and last elsewhere.
    ahead = F.when(kind == "email", F.greatest(F.length(surrogate) - F.length(surface), F.lit(0))).otherwise(0)
    start = F.struct(F.left(surrogate, ahead).alias("text"), (ahead + 1).alias("at"))

    def spell(a: Column, c: Column) -> Column:
        new = F.substring(surrogate, a["at"], F.lit(1))
        new = F.when(c != F.lower(c), F.upper(new)).otherwise(new)
        own = (kind.isin(*NUMBERS) & ~c.rlike("[0-9]")) | ((kind == "iban") & (c == " "))
        return F.struct(F.concat(a["text"], F.when(own, c).otherwise(new)).alias("text"), (a["at"] + F.when(own, 0).otherwise(1)).alias("at"))

    spelled = F.aggregate(F.split(surface, ""), start, spell, lambda a: F.concat(a["text"], F.substr(surrogate, a["at"])))
    words = F.split(surface, " ")
    # A keyed shift within the row: different given names of a family stay different, and none stays as it is.
    shift = F.conv(F.substring(F.sha2(F.concat_ws("\n", F.sha2(F.lit(key), 256), F.lit("given"), surrogate), 256), 1, 7), 16, 10).cast("long")

    def moved(w: Column, row: list[str]) -> Column:
        names = F.array(*map(F.lit, row))
        return F.get(names, ((F.array_position(names, w) + shift % (len(row) - 1)) % len(row)).cast("int"))


    def unlisted(w: Column) -> Column:
        digest = F.sha2(F.concat_ws("\n", F.sha2(F.lit(key), 256), F.lit("unlisted"), w), 256)
        spoken = [F.concat(*[F.get(F.array(*map(F.lit, s)), F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") % len(s)) for i in range(3)]) for s in (LATIN, CYRILLIC)]
        return F.when(w.rlike(rf"^(?:{TITLES})\.?$"), w).otherwise(F.initcap(F.when(w.rlike(r"\p{IsCyrillic}"), spoken[1]).otherwise(spoken[0])))

    given = lambda w: reduce(lambda rest, row: F.when(w.isin(*row), moved(w, row)).otherwise(rest), GIVEN + INITIALS, unlisted(w))
    family = F.when(F.element_at(words, -1) == F.upper(F.element_at(words, -1)), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    name = F.concat_ws(" ", F.transform(F.slice(words, F.lit(1), F.size(words) - 1), given), family)
    return F.when(kind == "ip", surrogate).when(kind == "name", name).otherwise(spelled)


def _write_bare(word: Column, families: Column) -> Column:
    """A capitalised word with the surrogate of the family that it, or a part between hyphens, names; else the word itself."""

    def own(w: Column) -> Column:
        new = families[F.lower(w)]
        return F.when(w == F.upper(w), F.upper(new)).otherwise(F.initcap(new))

    parts = F.array_join(F.transform(F.split(word, "-"), lambda w: F.coalesce(own(w), w)), "-")
    return F.coalesce(own(word), parts)


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, normal, surrogate) for distinct (kind, normal): unique within a type, and never the value of a real entity."""
    real = checkpoint(entities.select("kind", "normal").distinct())
    drawn = checkpoint(real.withColumn("attempt", F.lit(0)).withColumn("surrogate", _draw(key, F.col("kind"), F.col("normal"), F.col("attempt"))))
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "normal")).alias("first"), F.count("*").alias("times"))
        twice = (drawn.join(first.where("times > 1"), ["kind", "surrogate"]).where("struct(attempt, normal) != first").select("kind", "normal"))
        taken = drawn.join(real.select("kind", F.col("normal").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "normal")
        again = checkpoint(twice.union(taken).distinct())
        if again.isEmpty():
            return drawn.drop("attempt")
        redrawn = (drawn.join(again, ["kind", "normal"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
                   .withColumn("surrogate", _draw(key, F.col("kind"), F.col("normal"), F.col("attempt"))))
        drawn = checkpoint(drawn.join(again, ["kind", "normal"], "left_anti").select(redrawn.columns).union(redrawn))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, n_replaced): every input row as a struct with surrogates in its text, and the number of replaced mentions.

    Texts without personal data, empty and null texts stay as they are.
    Repeated rows get the same surrogates. A row's id may be null. The input
    may have any further columns.
    """
    own = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")]
    found = docs.select(*own, F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(PATTERN), F.lit(0))).alias("at", "surface"))
    found = checkpoint(found.distinct())
    surfaces = checkpoint(found.select("surface").distinct().withColumn("kind", _entity_type(F.col("surface")))
                          .withColumn("normal", _normal(F.col("kind"), F.col("surface"))))
    spelled = surfaces.join(draw_surrogates(surfaces, key), ["kind", "normal"]).select(
        "surface", _write(key, F.col("kind"), F.col("surface"), F.col("surrogate")).alias("new"), F.when(F.col("kind") == "name", F.struct("normal", "surrogate")).alias("family"))
    new = found.join(spelled, "surface").groupBy("id", "hash").agg(
        F.sort_array(F.collect_list(F.struct("at", "new"))).alias("new"), F.map_from_entries(F.collect_set("family")).alias("families"))
    rows = docs.select(F.struct("*").alias("row"), *own).alias("d").join(
        new.alias("n"), F.col("d.id").eqNullSafe(F.col("n.id")) & (F.col("d.hash") == F.col("n.hash")), "left")
    gaps = F.split(F.col(f"row.{text_col}"), PATTERN)
    families = F.col("families")

    def rewrite(gap: Column) -> Column:
        words = F.transform(F.regexp_extract_all(gap, F.lit(BARE), F.lit(0)), lambda w: _write_bare(w, families))
        new = F.array_join(F.zip_with(F.split(gap, BARE), words, lambda part, word: F.concat(part, F.coalesce(word, F.lit("")))), "")
        return F.when(F.size(families) > 0, new).otherwise(gap)

    joined = F.array_join(F.zip_with(gaps, F.col("new.new"), lambda gap, mention: F.concat(rewrite(gap), F.coalesce(mention, F.lit("")))), "")
    bare = F.filter(F.regexp_extract_all(F.array_join(gaps, "\n"), F.lit(BARE), F.lit(0)), lambda w: _write_bare(w, families) != w)
    n_bare = F.when(F.size(families) > 0, F.size(bare)).otherwise(0)
    text = F.when(F.col("new").isNull(), F.col(f"row.{text_col}")).otherwise(joined)
    return rows.select(F.col("row").withField(text_col, text).alias("row"), F.coalesce(F.array_size("new") + n_bare, F.lit(0)).alias("n_replaced"))
