-- Campaign products: the product name contains the campaign product anywhere.
SELECT sku_code, spu_name FROM products WHERE spu_name LIKE '%15节思维训练课%'
