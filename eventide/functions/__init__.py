"""Column functions: JVM string semantics, money text, event time, message text."""

from eventide.functions.javastr import (java_hash, java_split, register_functions, token_rows,
                                        utf16_length)
from eventide.functions.money import cents, is_money_text, money, trim_space
from eventide.functions.text import json_envelope, retract_text, row_text
from eventide.functions.timecols import epoch_ms_to_ts, format_epoch, shift_time, utc_date

__all__ = ["java_hash", "java_split", "register_functions", "token_rows", "utf16_length",
           "cents", "is_money_text", "money", "trim_space", "json_envelope", "retract_text",
           "row_text", "epoch_ms_to_ts", "format_epoch", "shift_time", "utc_date"]
