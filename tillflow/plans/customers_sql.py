"""DuckDB SQL equivalents of the non-ML plans in ``plans.customers``."""

from tillflow.plans.feeds_sql import BRONZE, line_items

ADDRESS_PERIODS = f"""
WITH starts AS (
    SELECT *, row_number() OVER card AS place, count(*) OVER (PARTITION BY CustomerCardNo) AS total
    FROM (SELECT CustomerCardNo, CreatedTime, row_id, DeliveryAddress.* FROM {BRONZE})
    WHERE CustomerCardNo != '' AND CreatedTime IS NOT NULL AND AddressLine IS NOT NULL
    WINDOW card AS (PARTITION BY CustomerCardNo ORDER BY CreatedTime, row_id)
    QUALIFY [AddressLine, City, State, PinCode]
            IS DISTINCT FROM lag([AddressLine, City, State, PinCode]) OVER card)
SELECT CustomerCardNo, (row_number() OVER periods)::INTEGER AS period_no,
       AddressLine, City, State, PinCode,
       CreatedTime AS valid_from, lead(CreatedTime) OVER periods AS valid_to,
       coalesce(lead(place) OVER periods, total + 1) - place AS invoices
FROM starts
WINDOW periods AS (PARTITION BY CustomerCardNo ORDER BY place)
"""

HOUSEHOLDS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT CustomerCardNo AS card, DeliveryAddress.ContactNumber AS contact
    FROM {BRONZE} WHERE CustomerCardNo != ''),
links AS (
    SELECT a.card, b.card AS other FROM uses a JOIN uses b USING (contact)
    WHERE trim(contact, '0') != ''),
reached AS (
    SELECT card, card AS member FROM uses
    UNION
    SELECT reached.card, links.other FROM reached JOIN links ON links.card = reached.member)
SELECT card AS CustomerCardNo, min(member) AS household_id, count(*) AS household_size
FROM reached GROUP BY card
"""

BASKET_ITEMS = f"""
SELECT DISTINCT InvoiceNumber AS basket, ItemCode AS item
FROM {line_items(BRONZE)}
WHERE InvoiceNumber IS NOT NULL AND ItemCode IS NOT NULL AND ItemQty > 0
"""

FREQUENT_ITEM_SETS = f"""
WITH RECURSIVE members AS ({BASKET_ITEMS}),
total AS (SELECT count(DISTINCT basket) AS n FROM members),
items AS (
    SELECT item, list(basket) AS holders, count(*) / (SELECT n FROM total) AS share
    FROM members GROUP BY item HAVING count(*) >= greatest(5, (SELECT n FROM total) / 1000)),
sets AS (
    SELECT [item] AS item_codes, holders, share AS chance FROM items
    UNION ALL
    SELECT list_append(item_codes, item), list(basket), any_value(chance * share)
    FROM (SELECT item_codes, chance, unnest(holders) AS basket FROM sets)
    JOIN members USING (basket)
    JOIN (SELECT item, share FROM items) USING (item)
    WHERE item > item_codes[-1]
    GROUP BY item_codes, item
    HAVING count(*) >= greatest(5, (SELECT n FROM total) / 1000))
SELECT item_codes, len(item_codes)::INTEGER AS set_size, len(holders) AS baskets,
       len(holders) / (SELECT n FROM total) / chance AS lift
FROM sets WHERE len(item_codes) > 1
"""
