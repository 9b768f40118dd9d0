from macropanel.cli import main

main()
