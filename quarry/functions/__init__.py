"""Column expressions and their SQL registrations."""

from quarry.functions.expressions import (
    age_years,
    build_date,
    can_send_card,
    card_date,
    collated_equals,
    date_key_month,
    date_key_year,
    fiscal_year,
    guid_key,
    income_band,
    is_guid,
    member_id,
    minimum_date,
    model_region_label,
    network_effective_date,
    numeric_date,
    period_index,
    quoted_list_item,
    recode,
    text_key,
    two_digit_zero_fill,
)
from quarry.functions.sql import register_sql_functions

__all__ = [
    "age_years",
    "build_date",
    "can_send_card",
    "card_date",
    "collated_equals",
    "date_key_month",
    "date_key_year",
    "fiscal_year",
    "guid_key",
    "income_band",
    "is_guid",
    "member_id",
    "minimum_date",
    "model_region_label",
    "network_effective_date",
    "numeric_date",
    "period_index",
    "quoted_list_item",
    "recode",
    "register_sql_functions",
    "text_key",
    "two_digit_zero_fill",
]
