"""Domain definitions for the complaint data: columns, categories, outcomes and default rules."""

from collections.abc import Iterable
from typing import NamedTuple

CREDIT_REPORTING = "Credit reporting"
DEBT_COLLECTION = "Debt collection"
MORTGAGE = "Mortgage"
CREDIT_CARD = "Credit card"
CATEGORIES = (CREDIT_REPORTING, DEBT_COLLECTION, MORTGAGE, CREDIT_CARD)

# Label for a report's grand total row across all categories.
TOTAL = "TOTAL"

# Maps internal column names to the 16 headers of the CSV export.
EXPORT_HEADERS = {
    "complaint_id": "Complaint ID",
    "date_received": "Date received",
    "date_sent": "Date sent to company",
    "product": "Product",
    "sub_product": "Sub-product",
    "issue": "Issue",
    "sub_issue": "Sub-issue",
    "narrative": "Consumer complaint narrative",
    "company": "Company",
    "public_response": "Company public response",
    "response": "Company response to consumer",
    "timely": "Timely response?",
    "state": "State",
    "zip_code": "ZIP code",
    "tags": "Tags",
    "submitted_via": "Submitted via",
}
EXPORT_COLUMNS = tuple(EXPORT_HEADERS)

# Export values treated as null. These match the default NA values of `pandas.read_csv`.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Narrative statuses, assigned after counting duplicate texts.
TEMPLATED = "templated"
UNIQUE = "unique"
EMPTY_AFTER_CLEANING = "empty_after_cleaning"
NO_NARRATIVE = "no_narrative"
NARRATIVE_UNMATCHED = "narrative_unmatched"
ABSENT = "absent"

# Default year ranges. Data collection began in late 2011 and narratives were added in 2015. The year
# after LAST_COMPLETE_YEAR is still missing narratives because of publication lag.
FIRST_COMPLETE_YEAR = 2012
FIRST_SERIES_YEAR = 2013
FIRST_NARRATIVE_YEAR = 2015
LAST_COMPLETE_YEAR = 2025

# Default baseline year for growth comparisons.
LAST_YEAR_BEFORE_SURGE = 2022


class ProductRule(NamedTuple):
    """Maps a product to a category, with optional sub-product exclusions."""

    product: str
    category: str
    excluded_sub_products: tuple[str, ...] = ()


class ResponseCode(NamedTuple):
    """Maps a company response to its three-level and four-level outcome labels."""

    response: str
    outcome3: str
    outcome4: str


# Prepaid sub-products, which are listed under the card products but are not credit cards.
PREPAID_SUB_PRODUCTS = (
    "Electronic Benefit Transfer / EBT card",
    "General purpose card",
    "General-purpose prepaid card",
    "Gift card",
    "Gift or merchant card",
    "Government benefit card",
    "Government benefit payment card",
    "ID prepaid card",
    "Mobile or digital wallet",
    "Mobile wallet",
    "Other special purpose card",
    "Payroll card",
    "Student prepaid card",
    "Transit card",
)

# Maps current and historical product names to the four categories.
PRODUCT_RULES = (
    ProductRule("Credit reporting", CREDIT_REPORTING),
    ProductRule(
        "Credit reporting or other personal consumer reports", CREDIT_REPORTING
    ),
    ProductRule(
        "Credit reporting, credit repair services, or other personal consumer reports",
        CREDIT_REPORTING,
    ),
    ProductRule("Debt collection", DEBT_COLLECTION),
    ProductRule("Mortgage", MORTGAGE),
    ProductRule("Credit card", CREDIT_CARD, PREPAID_SUB_PRODUCTS),
    ProductRule("Credit card or prepaid card", CREDIT_CARD, PREPAID_SUB_PRODUCTS),
)

IN_PROGRESS = "In progress"
NO_RELIEF = "No relief"
OTHER_OUTCOME = "Other / in progress"

# Responses that map to an unambiguous outcome.
RESPONSE_CODES = (
    ResponseCode("Closed with monetary relief", "Monetary relief", "Monetary relief"),
    ResponseCode(
        "Closed with non-monetary relief", "Non-monetary relief", "Non-monetary relief"
    ),
    ResponseCode("Closed with explanation", NO_RELIEF, "Explanation only"),
    ResponseCode("Closed without relief", NO_RELIEF, "No relief (other)"),
    ResponseCode("Closed", NO_RELIEF, "No relief (other)"),
)

# All response values used by the publisher; any other value is invalid.
LISTED_RESPONSES = (
    "Closed with explanation",
    "Closed with non-monetary relief",
    "Closed with monetary relief",
    "Closed without relief",
    "Closed with relief",
    "Closed",
    IN_PROGRESS,
    "Untimely response",
)

# Maps the legal names of the three national credit bureaus, as exported, to their short names.
BUREAUS = {
    "EQUIFAX, INC.": "Equifax",
    "Experian Information Solutions Inc.": "Experian",
    "TRANSUNION INTERMEDIATE HOLDINGS, INC.": "TransUnion",
}


def get_categories(rules: Iterable[ProductRule]) -> list[str]:
    """Return the distinct categories in `rules`, in order of first appearance."""
    return list(dict.fromkeys(rule.category for rule in rules))
