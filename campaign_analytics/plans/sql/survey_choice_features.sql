SELECT c.*, f.* EXCLUDE (sku)
FROM @survey_choices_all@ c
LEFT JOIN @product_features@ f ON c.sku = f.sku
