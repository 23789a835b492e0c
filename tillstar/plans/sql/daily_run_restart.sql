SELECT revenue_source, load_date, count(*) AS staged_rows, count(*) AS published_rows,
    0::BIGINT AS pending_rows, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM refreshed_facts
GROUP BY revenue_source, load_date
