FROM headers
