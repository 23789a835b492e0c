SELECT * EXCLUDE (loaded, extracted_at), NOT loaded AS newly_published, true AS loaded
FROM staged_products
