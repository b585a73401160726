-- Products whose English name matches ignoring case and trailing blanks, accents significant.
SELECT product_key, english_product_name FROM dim_product
WHERE upper(rtrim(english_product_name)) = upper(rtrim('trail bottle 750 ML  '))
