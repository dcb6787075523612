"""Recode products, responses and companies. Matching is exact, including case and whitespace.

Rules are inlined into the query plan as sets of literals, which avoids a join and allows predicate
pushdown. Each row costs one hash lookup per distinct output value, regardless of the number of rules.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, when

from plaintscope.domain import OTHER_OUTCOME, ProductRule, ResponseCode


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Map column values using `mapping`, returning null for unmapped values."""
    recoded = when(lit(False), lit(None).cast("string"))
    sources_by_target = defaultdict(list)
    for source, target in mapping.items():
        sources_by_target[target].append(source)
    for target, values in sources_by_target.items():
        recoded = recoded.when(col.isin(values), target)
    return recoded


def is_excluded(
    product: Column, sub_product: Column, rules: Sequence[ProductRule]
) -> Column:
    """Return whether the product's rule excludes the sub-product. A null sub-product is never excluded."""
    # Prefix each composite key with the product name's length so distinct pairs cannot collide.
    excluded_keys = [
        f"{len(rule.product)} {rule.product}{name}"
        for rule in rules
        for name in rule.excluded_sub_products
    ]
    has_exclusions = product.isin(
        [rule.product for rule in rules if rule.excluded_sub_products]
    )
    composite_key = concat(
        length(product).cast("string"), lit(" "), product, sub_product
    )
    return coalesce(has_exclusions & composite_key.isin(excluded_keys), lit(False))


def in_scope(
    product: Column, sub_product: Column, rules: Sequence[ProductRule]
) -> Column:
    """Return whether the complaint belongs to an in-scope category. The result is never null."""
    has_rule = product.isNotNull() & product.isin(*[rule.product for rule in rules])
    return has_rule & ~is_excluded(product, sub_product, rules)


def product_category(product: Column, rules: Sequence[ProductRule]) -> Column:
    """Map a product to its category, ignoring sub-product exclusions."""
    return recode(product, {rule.product: rule.category for rule in rules})


def studied_category(
    product: Column, sub_product: Column, rules: Sequence[ProductRule]
) -> Column:
    """Return the complaint's category, or null if it is out of scope."""
    return when(in_scope(product, sub_product, rules), product_category(product, rules))


def outcome3(response: Column, codes: Sequence[ResponseCode]) -> Column:
    """Map a response to monetary, non-monetary or no relief. Open, ambiguous and missing responses map to null."""
    return recode(response, {code.response: code.outcome3 for code in codes})


def outcome4(response: Column, codes: Sequence[ResponseCode]) -> Column:
    """Map a response like `outcome3`, but treat explanation-only responses as a separate outcome."""
    return recode(response, {code.response: code.outcome4 for code in codes})


def relief_group(response: Column, codes: Sequence[ResponseCode]) -> Column:
    """Map a response like `outcome3`, with a fallback group for open and ambiguous responses. Nulls are preserved."""
    return when(
        response.isNotNull(), coalesce(outcome3(response, codes), lit(OTHER_OUTCOME))
    )


def bureau(company: Column, bureaus: Mapping[str, str]) -> Column:
    """Return a credit bureau's short name, or null for any other company."""
    return recode(company, bureaus)
