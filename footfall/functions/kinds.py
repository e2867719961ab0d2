"""Predicates for classifying log rows. They apply to both raw and typed rows, and a row may match several or none."""

HAS_SESSION = "session_id <> ''"
HAS_USER = "user_id IS NOT NULL"

IS_SEARCH = "search_keyword <> ''"
IS_CLICK = "click_category_id IS NOT NULL"
IS_ORDER = "order_category_ids IS NOT NULL"
IS_PAYMENT = "pay_category_ids IS NOT NULL"

ACTION_TYPE_COUNTS = {
    "searches": f"count_if({IS_SEARCH})",
    "clicks": f"count_if({IS_CLICK})",
    "orders": f"count_if({IS_ORDER})",
    "payments": f"count_if({IS_PAYMENT})",
}

LOAD_DATE = "IF(date <> '', date, 'unknown')"
DISTINCT_SESSIONS = "count(DISTINCT nullif(session_id, ''))"
