SELECT l_orderkey, l_linenumber, concat_ws(',',
    if(l_partkey IS NOT NULL, NULL, 'l_partkey.notNull'),
    if(l_quantity > 0, NULL, 'l_quantity.positive'),
    if(l_extendedprice >= 1, NULL, 'l_extendedprice.validPrice'),
    if(l_tax > 0, NULL, 'l_tax.positive'),
    if(trim(l_returnflag, ' ') <> '', NULL, 'l_returnflag.notEmpty'),
    if(l_shipdate IS NOT NULL, NULL, 'l_shipdate.validDateFormat')
) AS error_keys
FROM lineitem
WHERE error_keys <> ''
