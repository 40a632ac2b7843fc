"""Column expressions: label decoding, phone masking, text times, safe arithmetic.

All helpers return ``pyspark.sql.Column`` built from Spark's built-in
functions, so they stay inside whole-stage code generation and behave the
same under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Labels the clean fact table writes for user attributes (values fixed by the
# warehouse's published output): gender 1/2/other, blank city and province,
# register channel APP / PC / other, account status 0 / other.
GENDER_MALE = "男"
GENDER_FEMALE = "女"
GENDER_UNKNOWN = "未知"
BLANK_CITY = "未知城市"
BLANK_PROVINCE = "未知省份"
CHANNEL_APP = "APP端"
CHANNEL_PC = "PC端"
CHANNEL_OTHER = "小程序"
STATUS_DISABLED = "禁用"
STATUS_NORMAL = "正常"

# Phone numbers: mainland mobile numbers after removing the +86 prefix and
# every non-digit; the mask keeps four leading and four trailing digits.
MOBILE_PATTERN = r"^1[3-9]\d{9}$"
PHONE_MASK = "****"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_gender(c) -> Column:
    c = col_of(c)
    return (F.when(c == 1, F.lit(GENDER_MALE))
            .when(c == 2, F.lit(GENDER_FEMALE))
            .otherwise(F.lit(GENDER_UNKNOWN)))


def blank_default(c, label: str) -> Column:
    """'' becomes ``label``; NULL stays NULL; other values unchanged."""
    c = col_of(c)
    return F.when(c == "", F.lit(label)).otherwise(c)


def decode_channel(c) -> Column:
    c = col_of(c)
    return (F.when(c == "APP", F.lit(CHANNEL_APP))
            .when(c == "PC", F.lit(CHANNEL_PC))
            .otherwise(F.lit(CHANNEL_OTHER)))


def decode_status(c) -> Column:
    c = col_of(c)
    return F.when(c == 0, F.lit(STATUS_DISABLED)).otherwise(F.lit(STATUS_NORMAL))


def mask_phone(c, keep_head: int = 4, keep_tail: int = 4) -> Column:
    """Clean and mask a phone number.

    Remove every '+86', then every non-digit; a valid mobile number keeps
    ``keep_head`` leading and ``keep_tail`` trailing digits around '****',
    anything else becomes '****'. NULL stays NULL.
    """
    c = col_of(c)
    digits = F.regexp_replace(F.replace(c, F.lit("+86"), F.lit("")), r"[^0-9]", "")
    masked = F.concat(F.substring(digits, 1, keep_head), F.lit(PHONE_MASK),
                      F.substring(digits, -keep_tail, keep_tail))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(digits.rlike(MOBILE_PATTERN), masked)
            .otherwise(F.lit(PHONE_MASK)))


def text_day(c) -> Column:
    """The 'yyyy-MM-dd' prefix of a text time (NULL stays NULL)."""
    return F.substring(col_of(c), 1, 10)


def text_date(c) -> Column:
    """DATE of a 'yyyy-MM-dd HH:mm:ss' text; NULL for blank or malformed text."""
    return F.try_to_date(text_day(c), "yyyy-MM-dd")


def text_timestamp(c, fmt: str = TIME_FORMAT) -> Column:
    """TIMESTAMP of a text time in ``fmt``; NULL when it is not a real time."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt))


def is_filled(c) -> Column:
    """Neither NULL nor ''."""
    c = col_of(c)
    return c.isNotNull() & (c != "")


def safe_divide(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(col_of(num), col_of(den))


def round_half_up(c, scale: int, precision: int = 20) -> Column:
    """Round half away from zero and type as DECIMAL(precision, scale)."""
    return F.round(col_of(c), scale).cast(f"decimal({precision},{scale})")


def decimal_ratio(num, den, scale: int, precision: int = 20, factor: int = 1) -> Column:
    """num * factor / den in exact decimal arithmetic, rounded half up once.

    NULL when den is 0 or NULL. The scaled numerator is typed DECIMAL(28,2) and
    the denominator DECIMAL(20,2), which leaves ten decimals in the quotient.
    """
    scaled = (col_of(num).cast("decimal(28,2)") * F.lit(factor)).cast("decimal(28,2)")
    q = F.try_divide(scaled, col_of(den).cast("decimal(20,2)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")
