"""PII definitions: Spark regex patterns, name lists and alphabets for generating surrogates."""

# Common given names by script and gender. A surrogate is drawn from the same list as the original.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Claire Claudia
        Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia
        Petra Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles
        Christopher Daniel David Edward François George Hans Henry Jacques James Javier John Joseph
        José Juan Jürgen Kevin Klaus Louis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Paul
        Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Людмила Марина Мария
        Наталья Ольга Светлана Татьяна Юлия""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь
        Михаил Николай Павел Пётр Сергей""".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics. Capitalised words after one are treated as a name even if not in GIVEN_NAMES.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Name suffixes that indicate gender or origin. Surrogates preserve them.
NAME_ENDINGS = """a e o ez son sen mann ski ska sky ov ova ev eva
    а я ов ова ев ева ин ина ский ская ος ου ης ας α η""".split()

# Pairs of (character class, replacement alphabet). The first matching class is used.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюяії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρστφχ"),
    (r"\p{IsArabic}", "بتجحدرزسشعفقكلمنه"),
    (r"\p{IsHebrew}", "בגדהזחטלמנסעקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHan}", "安波东芳刚海华建杰丽林明宁平强伟文小英宇"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
    (r"\p{IsHangul}", "경미민서수연영우은재정준지진현호"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
CAPITALISED = r"\p{Lu}(?:[\x27’]\p{Lu})?\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_SECRET_NAME = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\x22\x27]? ?[=:] ?[\x22\x27]?"
)

# PII types with a fixed format. If several match, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": rf"{_MAILBOX}@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){8,11}"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "access_key": r"A[KS]IA[A-Z0-9]{16}",
}

# Secrets have no fixed format. Match the value of a key like "password", unless it is all letters.
SECRET_PATTERN = (
    rf"(?<=[=:\x22\x27]|[=:] )(?<={_SECRET_NAME})(?!\p{{L}}++(?![\w+/-]))[\w+/-]{{6,}}+"
)

TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
GIVEN_NAME_PATTERN = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{TITLE_PATTERN}){{1,3}}|{GIVEN_NAME_PATTERN} (?:\p{{Lu}}\. )?)"
    rf"{CAPITALISED}(?:[ -]{CAPITALISED})?"
)

# The lookahead lets most words skip the patterns that cannot start with a letter.
_NUMBERS = "|".join(
    IDENTIFIER_PATTERNS[kind] for kind in ("card", "ip", "national_id", "phone")
)
_CODES = f"{IDENTIFIER_PATTERNS['iban']}|{IDENTIFIER_PATTERNS['access_key']}"
ANY_IDENTIFIER_PATTERN = rf"{IDENTIFIER_PATTERNS['email']}|{SECRET_PATTERN}|(?=[\d+(])(?:{_NUMBERS})|(?=[A-Z]{{2}})(?:{_CODES})"
