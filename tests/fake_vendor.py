"""A stand-in for the vendor's feed endpoint, made up for the tests: page n lists two products."""


def page(page_no: int) -> str:
    if page_no == 3:
        return '{"code":"E9999","message":"temporary error","result":null}'
    items = ",".join(f'{{"goodsCode":"G{page_no:03d}{i}","salePrice":"{1000 * i}"}}' for i in (1, 2))
    return '{"code":"0000","message":null,"result":{"listNum":2,"goodsList":[' + items + ']}}'
