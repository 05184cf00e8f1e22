"""What a workbook's file name says: the business date and the time of day.

Warehouse sections export one workbook per count; the only place the
count's date and whether it is a morning or an evening count are recorded
is the file name, e.g. ``остатки_вечер_05.01.2024_с000017.xlsx``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folders under the raw root that hold each kind of workbook.
STOCK_FOLDER = "raw/stocks/"
SUPPLY_FOLDER = "raw/supplies/"

# The only workbook suffix that is read; the test is case-sensitive, so
# '.XLSX' copies and '.csv' exports are ignored.
WORKBOOK_SUFFIX = ".xlsx"

# Words in a lower-cased file name that mark the count's time of day:
# 'утро' is morning, 'вечер' is evening.  Morning is tested first.
MORNING_WORD = "утро"
EVENING_WORD = "вечер"

DATE_IN_NAME = r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})"
DATE_FORMAT = "dd.MM.yyyy"

# The warehouse section's number, after an underscore and a Cyrillic 'с'.
SECTION_IN_NAME = r"_с([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name: Column | str) -> Column:
    """The first dd.MM.yyyy in the name as a DATE; NULL if absent or not a real date."""
    text = F.regexp_extract(_col(name), DATE_IN_NAME, 1)
    return F.try_to_date(text, DATE_FORMAT)


def section(name: Column | str) -> Column:
    """The section's number as text with its leading zeros; NULL if the name has none."""
    return F.nullif(F.regexp_extract(_col(name), SECTION_IN_NAME, 1), F.lit(""))


def time_of_day(name: Column | str) -> Column:
    """'morning', 'evening' or 'unknown' from the lower-cased file name."""
    lowered = F.lower(_col(name))
    return (
        F.when(lowered.contains(MORNING_WORD), F.lit("morning"))
        .when(lowered.contains(EVENING_WORD), F.lit("evening"))
        .otherwise(F.lit("unknown"))
    )


def is_workbook_name(name: Column | str) -> Column:
    """A name directly in the folder that the jobs read.

    Names in a sub-folder, hidden names ('.' or '_' first) and names not
    ending in '.xlsx' (case counts) are not workbooks to read.
    """
    n = _col(name)
    return (
        ~n.contains("/")
        & ~n.startswith("_")
        & ~n.startswith(".")
        & n.endswith(WORKBOOK_SUFFIX)
    )
