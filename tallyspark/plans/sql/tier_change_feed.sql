-- uses: reviewed_accounts
SELECT subscription_id, client_id, item_id, next_payment_date, revenue, revenue_available,
       current_tier, price_tier AS new_tier,
       if(price_tier > current_tier, 'upgrade', 'downgrade') AS direction,
       'price_tier_' || price_tier AS new_price_id
FROM reviewed_accounts
WHERE client_name <> '' AND outcome = 'changed'
