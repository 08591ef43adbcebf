-- Lines, revenue, cost and gross profit per order day and campaign as stored in the margin table.
SELECT order_date, utm_campaign, count(*) AS lines,
    CAST(coalesce(sum(tax_excl_incl_ship_cod), 0) AS decimal(28,2)) AS revenue,
    CAST(coalesce(sum(total_cp_actual), 0) AS decimal(28,2)) AS cost,
    CAST(coalesce(sum(tax_excl_incl_ship_cod - total_cp_actual), 0) AS decimal(28,2)) AS gp
FROM margin_lines
GROUP BY 1, 2
