SELECT *, date_of_sale AS sale_date,
       coalesce(is_test, 0) = 0 AND coalesce(is_exclude, 0) = 0 AS is_real
FROM an_enriched
WHERE kind = 'sale' AND row_kind = 'order'
