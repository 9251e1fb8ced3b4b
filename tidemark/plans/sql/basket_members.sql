SELECT symbol, basket, members FROM baskets JOIN basket_sizes USING (basket)
